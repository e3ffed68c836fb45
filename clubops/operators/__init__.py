"""Business operators over the desk tables: members, payments, inventory, sales, carts, activity."""

"""Plain Python loops that apply requests one at a time, as the desk does; the reference for tests."""

from __future__ import annotations

from collections import OrderedDict
from decimal import Decimal

ACCENTS = str.maketrans("áéíóúüñ", "aeiouun")


def fold(text):
    return None if text is None else text.lower().translate(ACCENTS)


def trim(text):
    return None if text is None else text.strip(" \t\n\r\f\x0b")


def checkout(carts, stock):
    """carts: list of (seq, items) in any order; items list of (product_id, quantity, unit_price)."""
    stock = dict(stock)
    out = {}
    for seq, items in sorted(carts, key=lambda c: c[0]):
        items = items or []
        if not items:
            out[seq] = ("empty_cart", None, None, None, None)
            continue
        summed = {}
        for pid, qty, _ in items:
            if qty is not None:
                summed[pid] = summed.get(pid, 0) + qty
        failure = None
        for pid, qty, _ in items:
            if qty is None or qty <= 0:
                failure = ("invalid_quantity", pid, None, None)
            elif pid is None or pid not in stock:
                failure = ("product_not_found", pid, None, None)
            elif summed[pid] > stock[pid]:
                failure = ("insufficient_stock", pid, stock[pid], summed[pid])
            if failure:
                break
        if failure:
            out[seq] = (*failure, None)
            continue
        for pid, q in summed.items():
            stock[pid] -= q
        total = sum((Decimal(q) * p for _, q, p in items), Decimal("0.00"))
        out[seq] = (None, None, None, None, total)
    return out, stock


def set_stock(requests, products):
    """requests: (seq, product_id, new_stock); products: {id: (name, stock)}."""
    stock = {pid: s for pid, (_, s) in products.items()}
    out = {}
    for seq, pid, new in sorted(requests, key=lambda r: r[0]):
        if new is None or new < 0:
            out[seq] = ("invalid_stock", None, None, None)
        elif pid is None or pid not in stock:
            out[seq] = ("product_not_found", None, None, None)
        else:
            old = stock[pid]
            stock[pid] = new
            out[seq] = (None, old, new, new - old)
    return out, stock


def step_stock(requests, products):
    """requests: (seq, product_id, step); products: {id: (name, stock)}."""
    stock = {pid: s for pid, (_, s) in products.items()}
    out = {}
    for seq, pid, step in sorted(requests, key=lambda r: r[0]):
        if step not in (1, -1):
            out[seq] = ("invalid_step", None, None)
        elif pid is None or pid not in stock:
            out[seq] = ("product_not_found", None, None)
        elif step == -1 and stock[pid] <= 0:
            out[seq] = ("below_zero", None, None)
        else:
            old = stock[pid]
            stock[pid] = old + step
            out[seq] = (None, old, old + step)
    return out, stock


def build_carts(events, products):
    """events: (cart_id, seq, op, product_id, qty); products: {id: (price, stock)}."""
    carts: dict = {}
    for cart_id, seq, op, pid, qty in sorted(set(events), key=lambda e: e[1]):
        lines = carts.setdefault(cart_id, OrderedDict())
        sellable = pid in products and products[pid][1] > 0
        stock = products[pid][1] if pid in products else 0
        if op == "clear":
            lines.clear()
        elif op == "add":
            if not sellable:
                continue
            if pid in lines:
                if lines[pid] < stock:
                    lines[pid] += 1
            else:
                lines[pid] = 1
        elif op == "change":
            if pid not in lines or qty is None:
                continue
            new = lines[pid] + qty
            if new <= 0:
                del lines[pid]
            elif new <= stock:
                lines[pid] = new
        elif op == "set":
            if pid not in lines:
                continue
            if qty is None or qty <= 0:
                del lines[pid]
            elif qty <= stock:
                lines[pid] = qty
        elif op == "remove":
            lines.pop(pid, None)
    out = []
    for cart_id, lines in carts.items():
        for rank, (pid, q) in enumerate(lines.items(), start=1):
            out.append((cart_id, rank, pid, q, products[pid][0]))
    return out


def update_products(requests, products):
    """requests: (seq, product_id, name, price, stock, user); products: {id: (name, price, stock, by)}."""
    before = {}
    for pid, (name, *_rest) in products.items():
        before.setdefault(fold(trim(name)), set()).add(pid)
    current = dict(products)
    claimed = {}
    out = {}
    for seq, pid, name, price, stock, user in sorted(requests, key=lambda r: r[0]):
        name = trim(name)
        if not name or price is None or price <= 0 or stock is None or stock < 0:
            out[seq] = "invalid_product"
            continue
        if pid is None or pid not in products:
            out[seq] = "product_not_found"
            continue
        key = fold(name)
        holders = before.get(key, set()) - {pid}
        if holders or (key in claimed and claimed[key] != pid):
            out[seq] = "duplicate_name"
            continue
        claimed.setdefault(key, pid)
        current[pid] = (name, price, stock, user)
        out[seq] = None
    return out, current


MONTHS = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto", "Septiembre", "Octubre",
          "Noviembre", "Diciembre"]


def replay_members(requests, members, payments, plans):
    """Member-side channels one at a time.

    requests: rows with seq, channel, member_id, user_id, requested_at, member, payment (dicts or None);
    members: {id: dict}; payments: {payment_id: member_id}; plans: {folded name: (plan_id, days, price)}.
    """
    members = {k: dict(v) for k, v in members.items()}
    payments = dict(payments)
    member_base = max(members, default=0)
    payment_base = max(payments, default=0)
    out = {}

    def missing(v):
        return v is None or v == ""

    for r in sorted(requests, key=lambda r: r["seq"]):
        ch, seq, mid, mem, pay = r["channel"], r["seq"], r["member_id"], r["member"], r["payment"]
        if ch == "registrar-socio":
            if mem is None or missing(mem["name"]) or missing(mem["phone"]) or mem["joined_on"] is None or missing(mem["plan"]):
                out[seq] = "missing_field"
            elif fold(mem["plan"]) not in plans:
                out[seq] = "invalid_plan"
            else:
                new = member_base + seq
                student = bool(mem["is_student"]) and not missing(mem["institute"])
                members[new] = {"name": mem["name"], "phone": mem["phone"], "shift": mem["shift"],
                                "institute": mem["institute"] if student else None, "joined_on": mem["joined_on"],
                                "join_month": MONTHS[mem["joined_on"].month - 1]}
                payments[payment_base + seq] = new
                out[seq] = None
        elif ch == "actualizar-socio":
            if mem is None or missing(mem["name"]) or missing(mem["phone"]) or mem["joined_on"] is None:
                out[seq] = "missing_field"
                continue
            out[seq] = None
            if mid in members:
                student = bool(mem["is_student"]) and not missing(mem["institute"])
                members[mid].update({"name": mem["name"], "phone": mem["phone"], "shift": mem["shift"],
                                     "institute": mem["institute"] if student else None,
                                     "joined_on": mem["joined_on"], "join_month": MONTHS[mem["joined_on"].month - 1]})
        elif ch == "eliminar-socio":
            if mid is None or mid not in members:
                out[seq] = "member_not_found"
            else:
                del members[mid]
                payments = {k: v for k, v in payments.items() if v != mid}
                out[seq] = None
        elif ch == "registrar-pago":
            if pay is None or missing(pay["plan"]) or missing(pay["method"]):
                out[seq] = "missing_field"
            elif fold(pay["plan"]) not in plans:
                out[seq] = "invalid_plan"
            elif mid is None or mid not in members:
                out[seq] = "member_not_found"
            else:
                payments[payment_base + seq] = mid
                out[seq] = None
    return out, members, payments


def replay_shop(requests, tables):
    """Products, sales and sessions one request at a time.

    requests: dicts; tables: lists of dicts by table name. Returns the reasons, and products, tickets,
    ticket lines and new audit rows (seq, action, description) as they stand at the end.
    """
    products = {p["product_id"]: dict(p) for p in tables["products"]}
    tickets = {t["sale_id"]: t for t in tables["tickets"]}
    lines = {}
    for line in tables["ticket_lines"]:
        lines.setdefault(line["sale_id"], []).append(line)
    users = {u["user_id"]: u["name"] for u in tables["staff"]}
    next_product, next_sale = max(products, default=0), max(tickets, default=0)
    reasons, audit = {}, []

    def changed(r, product, new):
        delta = new - product["stock"]
        text = f'Stock de "{product["name"]}" cambió de {product["stock"]} a {new} ({"+" if delta > 0 else ""}{delta})'
        audit.append((r["seq"], "Aumentar stock" if delta > 0 else "Reducir stock", text))
        product.update(stock=new, updated_by=r["user_id"])

    def judge(r):
        channel, seq, made = r["channel"], r["seq"], r.get("made_by")
        new = r["product"] or {}
        if channel == "login-success" or channel == "logout":
            if r["user_id"] not in users:
                return "user_not_found"
            login = channel == "login-success"
            text = f"Usuario {users[r['user_id']]} inició sesión" if login else "Usuario cerró sesión"
            audit.append((seq, "Inicio de sesión" if login else "Cierre de sesión", text))
            return None
        if channel == "procesar-venta":
            items = [
                (next_product + made if i["product_id"] is None and made is not None else i["product_id"], i["quantity"], i["unit_price"])
                for i in r["cart"] or []
            ]
            out, left = checkout([(seq, items)], {k: p["stock"] for k, p in products.items()})
            if out[seq][0]:
                return out[seq][0]
            for key, stock in left.items():
                products[key]["stock"] = stock
            tickets[next_sale + seq] = {"sale_id": next_sale + seq, "total": out[seq][4]}
            lines[next_sale + seq] = [{"product_id": p, "quantity": q, "unit_price": u} for p, q, u in items]
            return None
        if channel == "cancelar-venta":
            sale = r["sale_id"] if r["sale_id"] is not None or made is None else next_sale + made
            if sale not in tickets:
                return "sale_not_found"
            del tickets[sale]
            for line in lines.pop(sale, []):
                if line["product_id"] in products:
                    products[line["product_id"]]["stock"] += line["quantity"]
            audit.append((seq, "Cancelar venta", f"Venta #{sale} cancelada y stock restaurado"))
            return None
        if channel in ("add-producto", "actualizar-producto"):
            name, price, stock = trim(new.get("name")), new.get("price"), new.get("stock")
            if not name or price is None or price <= 0 or stock is None or stock < 0:
                return "invalid_product"
        if channel == "update-stock" and (new.get("new_stock") is None or new["new_stock"] < 0):
            return "invalid_stock"
        if channel == "ajustar-stock" and new.get("step") not in (1, -1):
            return "invalid_step"
        key = r["product_id"] if r["product_id"] is not None or made is None else next_product + made
        if channel == "add-producto":
            key = next_product + seq
        elif key not in products:
            return "product_not_found"
        if channel in ("add-producto", "actualizar-producto"):
            if any(k != key and fold(trim(p["name"])) == fold(name) for k, p in products.items()):
                return "duplicate_name"
            products[key] = {"product_id": key, "name": name, "price": price, "stock": stock, "updated_by": r["user_id"]}
        elif channel == "update-stock":
            changed(r, products[key], new["new_stock"])
        elif channel == "ajustar-stock":
            if new["step"] < 0 and products[key]["stock"] <= 0:
                return "below_zero"
            changed(r, products[key], products[key]["stock"] + new["step"])
        elif any(line["product_id"] == key for sale in lines.values() for line in sale):
            return "has_sales"
        else:
            del products[key]
        return None

    for r in sorted(requests, key=lambda r: r["seq"]):
        reasons[r["seq"]] = judge(r)
    return reasons, products, tickets, lines, audit

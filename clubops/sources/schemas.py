"""Declared schemas of the desk tables and the Spanish column names they may arrive under.

`money` is DECIMAL(12,2); event times are TIMESTAMP_NTZ (local wall clock).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(18, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEMBER_PAYLOAD = _schema(
    ("name", StringType()),
    ("phone", StringType()),
    ("shift", StringType()),
    ("is_student", BooleanType()),
    ("institute", StringType()),
    ("joined_on", DateType()),
    ("plan", StringType()),
    ("amount", MONEY),
)
PAYMENT_PAYLOAD = _schema(
    ("plan", StringType()),
    ("start_date", DateType()),
    ("method", StringType()),
    ("notes", StringType()),
)
PRODUCT_PAYLOAD = _schema(
    ("name", StringType()),
    ("price", MONEY),
    ("stock", IntegerType()),
    ("new_stock", IntegerType()),
    ("step", IntegerType()),
)
CART_ITEM = _schema(
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
)

SCHEMAS: dict[str, StructType] = {
    "staff": _schema(
        ("user_id", LongType()),
        ("name", StringType()),
        ("username", StringType()),
        ("role", StringType()),
    ),
    "plans": _schema(
        ("plan_id", LongType()),
        ("plan", StringType()),
        ("duration_days", IntegerType()),
        ("price", MONEY),
    ),
    "members": _schema(
        ("member_id", LongType()),
        ("name", StringType()),
        ("phone", StringType()),
        ("shift", StringType()),
        ("institute", StringType()),
        ("joined_on", DateType()),
        ("join_month", StringType()),
        ("created_by", LongType()),
    ),
    "payments": _schema(
        ("payment_id", LongType()),
        ("member_id", LongType()),
        ("plan_id", LongType()),
        ("paid_at", TimestampNTZType()),
        ("amount", MONEY),
        ("start_date", DateType()),
        ("end_date", DateType()),
        ("created_by", LongType()),
    ),
    "products": _schema(
        ("product_id", LongType()),
        ("name", StringType()),
        ("price", MONEY),
        ("stock", IntegerType()),
        ("updated_by", LongType()),
    ),
    "tickets": _schema(
        ("sale_id", LongType()),
        ("user_id", LongType()),
        ("sold_at", TimestampNTZType()),
        ("total", MONEY),
    ),
    "ticket_lines": _schema(
        ("sale_id", LongType()),
        ("product_id", LongType()),
        ("quantity", IntegerType()),
        ("unit_price", MONEY),
    ),
    "checkins": _schema(
        ("attendance_id", LongType()),
        ("member_id", LongType()),
        ("checked_in_at", TimestampNTZType()),
    ),
    "activity_log": _schema(
        ("activity_id", LongType()),
        ("user_id", LongType()),
        ("action", StringType()),
        ("description", StringType()),
        ("occurred_at", TimestampNTZType()),
    ),
    "requests": _schema(
        ("seq", LongType()),
        ("channel", StringType()),
        ("user_id", LongType()),
        ("requested_at", TimestampNTZType()),
        ("member_id", LongType()),
        ("product_id", LongType()),
        ("sale_id", LongType()),
        ("member", MEMBER_PAYLOAD),
        ("payment", PAYMENT_PAYLOAD),
        ("product", PRODUCT_PAYLOAD),
        ("cart", ArrayType(CART_ITEM, True)),
    ),
    "cart_events": _schema(
        ("cart_id", LongType()),
        ("seq", LongType()),
        ("op", StringType()),
        ("product_id", LongType()),
        ("qty", IntegerType()),
        ("clicked_at", TimestampNTZType()),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

# The next day's requests, which may mean a row that an earlier submission (`made_by`) makes.
SCHEMAS["followups"] = StructType([*SCHEMAS["requests"].fields, StructField("made_by", LongType(), True)])

# The nine tables that a job's snapshot holds (requests and cart events are inputs only).
STORED_TABLES = (
    "staff",
    "plans",
    "members",
    "payments",
    "products",
    "tickets",
    "ticket_lines",
    "checkins",
    "activity_log",
)

# Event tables and the time column whose calendar month partitions them on write.
EVENT_TIME_COLUMNS = {
    "payments": "paid_at",
    "tickets": "sold_at",
    "checkins": "checked_in_at",
    "activity_log": "occurred_at",
}

# Spanish table names of the desk database and the English names used here.
SPANISH_TABLES = {
    "usuarios": "staff",
    "membresias": "plans",
    "socios": "members",
    "pagos": "payments",
    "productos": "products",
    "ventas": "tickets",
    "detalle_ventas": "ticket_lines",
    "asistencias": "checkins",
    "historial_actividades": "activity_log",
}

# Spanish column names of the desk database, per English table, mapped to the English names.
SPANISH_COLUMNS = {
    "staff": {"id_usuario": "user_id", "nombre": "name", "usuario": "username", "rol": "role"},
    "plans": {"id_membresia": "plan_id", "tipo": "plan", "duracion_dias": "duration_days", "precio": "price"},
    "members": {
        "id_socio": "member_id",
        "nombre": "name",
        "celular": "phone",
        "tipo_turno": "shift",
        "instituto": "institute",
        "fecha_ingreso": "joined_on",
        "mes_inscripcion": "join_month",
        "registrado_por": "created_by",
    },
    "payments": {
        "id_pago": "payment_id",
        "id_socio": "member_id",
        "id_membresia": "plan_id",
        "fecha_pago": "paid_at",
        "monto": "amount",
        "fecha_inicio": "start_date",
        "fecha_fin": "end_date",
        "registrado_por": "created_by",
    },
    "products": {
        "id_producto": "product_id",
        "nombre": "name",
        "precio": "price",
        "stock": "stock",
        "agregado_por": "updated_by",
    },
    "tickets": {"id_venta": "sale_id", "id_usuario": "user_id", "fecha": "sold_at", "total": "total"},
    "ticket_lines": {
        "id_venta": "sale_id",
        "id_producto": "product_id",
        "cantidad": "quantity",
        "precio_unitario": "unit_price",
    },
    "checkins": {"id_asistencia": "attendance_id", "id_socio": "member_id", "fecha": "checked_in_at"},
    "activity_log": {
        "id_historial": "activity_id",
        "id_usuario": "user_id",
        "accion": "action",
        "descripcion": "description",
        "fecha": "occurred_at",
    },
}

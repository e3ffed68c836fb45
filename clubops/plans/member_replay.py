"""Replay the member-side channels of a request log together, in `seq` order.

`registrar-socio`, `actualizar-socio`, `eliminar-socio` and `registrar-pago` all act on members,
so a request sees the effects of earlier requests of the other channels: a payment after the
member was deleted is `member_not_found`, a deletion also removes the payments recorded earlier
in the batch, an update after a deletion changes nothing, and requests may name a member that
an earlier enrolment created (its key is the member table's largest key plus the enrolment's
`seq`). Everything follows from one existence interval per member: from its creation (0 for
members already stored) to its first accepted deletion, found with joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubops.functions.dates import month_name
from clubops.functions.text import fold, is_missing
from clubops.operators.jobs import JobResult, first_failure
from clubops.operators.keys import key_base
from clubops.session import cut_lineage

MEMBER_CHANNELS = ("registrar-socio", "actualizar-socio", "eliminar-socio", "registrar-pago")


def _institute(payload: str):
    student = F.coalesce(F.col(f"{payload}.is_student"), F.lit(False))
    institute = F.col(f"{payload}.institute")
    return F.when(student & ~is_missing(institute), institute).otherwise(F.lit(None).cast("string"))


def replay_member_requests(
    members: DataFrame,
    payments: DataFrame,
    plans: DataFrame,
    checkins: DataFrame,
    requests: DataFrame,
    bases: dict[str, int] | None = None,
) -> JobResult:
    """Outcome per member-side request (`seq`, `channel`, `member_id`, `reason`) and the new tables.

    New keys are the tables' largest plus `seq`; `bases` gives other numbers to add `seq` to.
    """
    asked = requests.where(F.col("channel").isin(*MEMBER_CHANNELS))
    plan_names = plans.select(fold("plan").alias("_plan_key"), "plan_id", "duration_days", F.col("price").alias("_price"))
    if bases is None:
        base = key_base(members, "member_id").withColumnRenamed("_key_base", "_member_base").crossJoin(
            key_base(payments, "payment_id").withColumnRenamed("_key_base", "_payment_base")
        )
        asked = asked.crossJoin(base)
    else:
        given = {"_member_base": bases["members"], "_payment_base": bases["payments"]}
        asked = asked.withColumns({name: F.lit(base).cast("bigint") for name, base in given.items()})
    m, p = "member", "payment"
    plan_text = F.when(F.col("channel") == "registrar-socio", F.col(f"{m}.plan")).otherwise(F.col(f"{p}.plan"))
    staged = asked.withColumn("_plan_key", fold(plan_text)).join(plan_names, "_plan_key", "left")

    # Static checks, the same as each channel's own job.
    enrol, update, delete, pay = (F.col("channel") == c for c in MEMBER_CHANNELS)
    static = first_failure(
        (
            enrol
            & (
                is_missing(F.col(f"{m}.name"))
                | is_missing(F.col(f"{m}.phone"))
                | F.col(f"{m}.joined_on").isNull()
                | is_missing(F.col(f"{m}.plan"))
            ),
            "missing_field",
        ),
        (
            update
            & (is_missing(F.col(f"{m}.name")) | is_missing(F.col(f"{m}.phone")) | F.col(f"{m}.joined_on").isNull()),
            "missing_field",
        ),
        (pay & (is_missing(F.col(f"{p}.plan")) | is_missing(F.col(f"{p}.method"))), "missing_field"),
        ((enrol | pay) & F.col("plan_id").isNull(), "invalid_plan"),
    )
    staged = staged.withColumn("_static", static).withColumn(
        "_target", F.when(enrol, F.col("_member_base") + F.col("seq")).otherwise(F.col("member_id"))
    )

    # When each member exists: created at 0 (stored) or at its enrolment's seq.
    created = staged.where(enrol & F.col("_static").isNull()).select(
        F.col("_target").alias("member_id"), F.col("seq").alias("_born")
    )
    born = members.select("member_id", F.lit(0).cast("bigint").alias("_born")).unionByName(created)
    deletions = staged.where(delete & F.col("member_id").isNotNull()).select("member_id", "seq")
    first_delete = (
        deletions.join(born, "member_id")
        .where(F.col("seq") > F.col("_born"))
        .groupBy("member_id")
        .agg(F.min("seq").alias("_died"))
    )
    lives = born.join(first_delete, "member_id", "left")
    judged = staged.join(lives.withColumnRenamed("member_id", "_target"), "_target", "left")
    alive = (
        F.col("_born").isNotNull()
        & (F.col("_born") < F.col("seq"))
        & (F.col("_died").isNull() | (F.col("seq") < F.col("_died")))
    )
    reason = F.coalesce(
        F.col("_static"),
        F.when((delete | pay) & F.col("member_id").isNull(), F.lit("member_not_found")),
        F.when(delete & ~F.coalesce(F.col("seq") == F.col("_died"), F.lit(False)), F.lit("member_not_found")),
        F.when(pay & ~F.coalesce(alive, F.lit(False)), F.lit("member_not_found")),
    )
    judged = judged.withColumn("reason", reason).withColumn("_alive", F.coalesce(alive, F.lit(False)))
    # The outcome and all three tables derive from the judged requests, so these are computed once.
    judged = cut_lineage(judged, "judged-members")
    outcome = judged.select("seq", "channel", F.when(~enrol | F.col("reason").isNull(), F.col("_target")).alias("member_id"), "reason")

    ok = F.col("reason").isNull()
    new_members = judged.where(enrol & ok).select(
        F.col("_target").alias("member_id"),
        F.col(f"{m}.name").alias("name"),
        F.col(f"{m}.phone").alias("phone"),
        F.col(f"{m}.shift").alias("shift"),
        _institute(m).alias("institute"),
        F.col(f"{m}.joined_on").alias("joined_on"),
        month_name(F.col(f"{m}.joined_on")).alias("join_month"),
        F.col("user_id").alias("created_by"),
    )
    first_payments = judged.where(enrol & ok).select(
        (F.col("_payment_base") + F.col("seq")).alias("payment_id"),
        F.col("_target").alias("member_id"),
        "plan_id",
        F.col(f"{m}.joined_on").cast("timestamp_ntz").alias("paid_at"),
        F.col(f"{m}.amount").alias("amount"),
        F.col(f"{m}.joined_on").alias("start_date"),
        F.date_add(F.col(f"{m}.joined_on"), F.col("duration_days")).alias("end_date"),
        F.col("user_id").alias("created_by"),
    )
    start = F.coalesce(F.col(f"{p}.start_date"), F.to_date("requested_at"))
    paid = judged.where(pay & ok).select(
        (F.col("_payment_base") + F.col("seq")).alias("payment_id"),
        F.col("_target").alias("member_id"),
        "plan_id",
        F.col("requested_at").alias("paid_at"),
        F.col("_price").alias("amount"),
        start.alias("start_date"),
        F.date_add(start, F.col("duration_days")).alias("end_date"),
        F.col("user_id").alias("created_by"),
    )
    latest = (
        judged.where(update & ok & F.col("_alive"))
        .groupBy(F.col("_target").alias("member_id"))
        .agg(
            F.max_by(
                F.struct(
                    F.col(f"{m}.name").alias("name"),
                    F.col(f"{m}.phone").alias("phone"),
                    F.col(f"{m}.shift").alias("shift"),
                    _institute(m).alias("institute"),
                    F.col(f"{m}.joined_on").alias("joined_on"),
                ),
                "seq",
            ).alias("new")
        )
    )
    gone = judged.where(delete & ok).select("member_id")
    everyone = members.unionByName(new_members).join(latest, "member_id", "left")
    changed = F.col("new").isNotNull()
    updated = everyone.select(
        "member_id",
        *(
            F.when(changed, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
            for c in ("name", "phone", "shift", "institute", "joined_on")
        ),
        F.when(changed, month_name(F.col("new.joined_on"))).otherwise(F.col("join_month")).alias("join_month"),
        "created_by",
    ).join(gone, "member_id", "left_anti")
    all_payments = payments.unionByName(first_payments).unionByName(paid)
    return JobResult(
        outcome=outcome,
        tables={
            "members": updated,
            "payments": all_payments.join(gone, "member_id", "left_anti"),
            "checkins": checkins.join(gone, "member_id", "left_anti"),
        },
        appended={"members": new_members, "payments": first_payments.unionByName(paid)},
    )

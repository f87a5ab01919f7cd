"""The recovery queue: which detected findings to work, who works them, and
how a finding moves through its lifecycle."""

from __future__ import annotations

import heapq
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwatch.functions.ordering import global_rank
from leakwatch.functions.timeutil import utc_ts
from leakwatch.policy import CODED, Policy
from leakwatch.schemas import STATUSES

SCORE = T.DecimalType(12, 2)

# Allowed lifecycle moves: (from, to).
ALLOWED_MOVES = [("detected", "investigating"), ("investigating", "recovering"),
                 ("recovering", "recovered"), ("recovering", "written_off")]
END_STATES = ["recovered", "written_off"]


def priority_score(policy: Policy = CODED) -> Column:
    """Amount times the severity weight (10 critical, 5 high, 2 medium, else 1)."""
    weight = F.lit(policy.default_priority_weight)
    for severity, w in sorted(policy.priority_weights.items(), key=lambda kv: -kv[1]):
        weight = F.when(F.col("severity") == severity, F.lit(w)).otherwise(weight)
    return (F.col("leakage_amount") * weight.cast(T.DecimalType(4, 0))).cast(SCORE)


def queue_order(policy: Policy = CODED) -> list[Column]:
    """Largest first (amount, or score under the documented policy), then
    oldest, then id; the final id makes the order total."""
    lead = F.col("leakage_amount").desc_nulls_last()
    if policy.queue_order == "score":
        lead = priority_score(policy).desc_nulls_last()
    return [lead, F.col("created_at").asc_nulls_last(), F.col("id").asc()]


def detected(findings: DataFrame) -> DataFrame:
    return findings.where(F.col("status") == "detected")


def ordered_team(team: DataFrame) -> DataFrame:
    """Team rows with their 0-based index by slot and the team size.

    The roster is a handful of rows; an empty roster is an error rather
    than an empty assignment.
    """
    if team.limit(1).count() == 0:
        raise ValueError("the recovery team is empty; nobody can be assigned")
    by_slot = Window.orderBy(F.col("slot").asc(), F.col("email").asc())
    return (team.withColumn("_member", (F.row_number().over(by_slot) - 1).cast("int"))
            .withColumn("_team_size", F.count(F.lit(1)).over(Window.partitionBy())))


def assign_round_robin(queue: DataFrame, team: DataFrame, position_col: str) -> DataFrame:
    """Member ``position mod team size``, by slot order. ``team`` is a roster
    of a few rows, so it is broadcast."""
    members = F.broadcast(ordered_team(team).select(
        "_member", "_team_size", F.col("email").alias("assigned_to"),
        F.col("name").alias("assignee_name")))
    sized = queue.drop("assigned_to", "assignee_name") \
        .crossJoin(members.select("_team_size").limit(1))
    return (sized.join(members.drop("_team_size"),
                       F.pmod(F.col(position_col), F.col("_team_size")) == F.col("_member"))
            .drop("_member", "_team_size"))


def recovery_queue(findings: DataFrame, policy: Policy = CODED) -> DataFrame:
    """The first ``queue_size`` detected findings with ``queue_position``.

    The limit plans as a top-k per task (TakeOrderedAndProject); only the
    kept rows are numbered.
    """
    head = detected(findings).orderBy(*queue_order(policy)).limit(policy.queue_size)
    numbered = Window.orderBy(*queue_order(policy))
    return head.withColumn("queue_position", (F.row_number().over(numbered) - 1).cast("int"))


def recovery_assignments(findings: DataFrame, team: DataFrame,
                         policy: Policy = CODED) -> DataFrame:
    """The queue handed round-robin to the team, with priority scores."""
    queue = recovery_queue(findings, policy).withColumn("priority_score", priority_score(policy))
    return assign_round_robin(queue, team, "queue_position")


def apply_assignments(findings: DataFrame, assignments: DataFrame, as_of: Column) -> DataFrame:
    """Set assigned findings to ``investigating`` with assignee and time."""
    a = assignments.select(F.col("id").alias("_aid"), F.col("assigned_to").alias("_to"))
    hit = F.col("_aid").isNotNull()
    return (findings.join(a, F.col("id") == F.col("_aid"), "left")
            .withColumn("status", F.when(hit, F.lit("investigating")).otherwise(F.col("status")))
            .withColumn("assigned_to", F.when(hit, F.col("_to")).otherwise(F.col("assigned_to")))
            .withColumn("assigned_at", F.when(hit, as_of).otherwise(F.col("assigned_at")))
            .withColumn("updated_at", F.when(hit, as_of).otherwise(F.col("updated_at")))
            .drop("_aid", "_to"))


def backlog_schedule(findings: DataFrame, team: DataFrame, as_of: Column,
                     every_hours: int = 4, policy: Policy = CODED) -> DataFrame:
    """Successive recovery runs that would clear the whole detected backlog.

    Rank r in queue order gives run ``r div size``, position ``r mod size``
    and the run time ``as_of + every_hours x run``. The rank is global, so it
    comes from ``global_rank`` rather than one unpartitioned window.
    """
    size = policy.queue_size
    ranked = global_rank(detected(findings), queue_order(policy), "_rank")
    runs = (ranked
            .withColumn("run", F.floor(F.col("_rank") / F.lit(size)).cast("bigint"))
            .withColumn("queue_position", F.pmod(F.col("_rank"), F.lit(size)).cast("int")))
    assigned = assign_round_robin(runs, team, "queue_position")
    return assigned.withColumn(
        "scheduled_at",
        as_of + F.make_dt_interval(hours=(F.col("run") * F.lit(every_hours)).cast("int")))


def scheduled_assignments(findings: DataFrame, updates: DataFrame, team: DataFrame, start: datetime, runs: int,
                          every_hours: int = 4, policy: Policy = CODED) -> DataFrame:
    """What a series of recovery runs from ``start`` hands to the team, while the team changes findings itself.

    Each run takes the head of the queue among the findings that exist by then
    and are still detected. A finding leaves the queue when a run takes it or
    when ``updates`` first start its investigation, so the runs in which it can
    be taken lie in a row. Of the findings that share their first and last run,
    all runs together take only the head. These heads are all that one task
    replays, at most ``queue_size`` for each run and each pair of runs.

    Returns id, queue_position, assigned_to, assignee_name and assigned_at.
    """
    begin, step = utc_ts(start), every_hours * 3_600_000_000
    passed = lambda at: F.unix_micros(at) - F.unix_micros(begin)
    started = updates.where((F.col("new_status") == "investigating") & (F.col("changed_at") >= begin)) \
        .groupBy(F.col("finding_id").alias("id")).agg(F.min("changed_at").alias("_started"))
    waiting = detected(findings).join(started.hint("merge"), "id", "left") \
        .withColumn("first_run", F.greatest(F.lit(0), F.coalesce(F.ceil(passed(F.col("created_at")) / step), F.lit(0)))) \
        .withColumn("last_run", F.least(F.lit(runs - 1), F.coalesce(F.floor(passed(F.col("_started")) / step),
                                                                    F.lit(runs - 1)))) \
        .where("first_run <= last_run")
    alike = Window.partitionBy("first_run", "last_run").orderBy(*queue_order(policy))
    heads = waiting.withColumn("_place", F.row_number().over(alike)).where(F.col("_place") <= runs * policy.queue_size) \
        .where(F.col("_place") <= (F.col("last_run") - F.col("first_run") + 1) * policy.queue_size) \
        .withColumn("place", F.row_number().over(Window.orderBy(*queue_order(policy)))) \
        .select("id", "place", "first_run", "last_run")

    def replay(pool: pd.DataFrame) -> pd.DataFrame:
        pool, queue, taken = pool.sort_values("first_run"), [], []
        arriving = list(zip(pool.first_run, pool.place, pool.last_run, pool.id))[::-1]
        for run in range(runs):
            while arriving and arriving[-1][0] <= run:
                heapq.heappush(queue, arriving.pop()[1:])
            position = 0
            while queue and position < policy.queue_size:
                _, last, finding = heapq.heappop(queue)
                if last >= run:
                    taken.append((finding, run, position))
                    position += 1
        return pd.DataFrame(taken, columns=["id", "run", "queue_position"])

    taken = heads.groupBy().applyInPandas(replay, "id string, run long, queue_position int")
    return assign_round_robin(taken, team, "queue_position").select(
        "id", "queue_position", "assigned_to", "assignee_name",
        F.timestamp_micros(F.unix_micros(begin) + F.col("run") * F.lit(step)).alias("assigned_at"))


def advance_status(findings: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply status changes along the lifecycle, in (changed_at, update_id) order.

    The lifecycle is a chain (detected, investigating, recovering, then one
    of two end states), so each accepted move raises a finding one step and
    the accepted updates are: the first move one step above the stored
    status, then the first later move one step above that, and so on. Each
    step is a minimum over the finding's updates, so they are never sorted.
    Updates and findings both grow with the ledger: they meet in a merge join,
    which sends neither through the driver, and the minima need no more shuffles.

    Returns ``(advanced, rejected)``. ``advanced`` has one row per finding
    with an accepted update: final status, resolved_at, resolution_notes and
    ``accepted_updates``. ``rejected`` lists the refused updates with a reason.
    """
    level = {"detected": 0, "investigating": 1, "recovering": 2,
             "recovered": 3, "written_off": 3}
    level_of = F.create_map(*[x for k, v in level.items() for x in (F.lit(k), F.lit(v))])
    stored = findings.select(F.col("id").alias("finding_id"), F.col("status").alias("_stored"),
                             "resolved_at", "resolution_notes", F.lit(True).alias("_known"))
    # Unknown findings and unknown statuses have no climb, so they never count as a move.
    asked = updates.dropDuplicates(["update_id"]).join(stored.hint("merge"), "finding_id", "left") \
        .withColumn("_climb", level_of[F.col("new_status")] - level_of[F.col("_stored")]) \
        .withColumn("_order", F.struct("changed_at", "update_id"))
    moves = ["_move1", "_move2", "_move3"]
    for step, move in enumerate(moves, 1):
        fits = F.col("_climb") == step
        if step > 1:
            fits &= F.col("_order") > F.col(moves[step - 2])
        asked = asked.withColumn(move, F.min(F.when(fits, F.col("_order"))).over(Window.partitionBy("finding_id")))
    accepted = F.coalesce(F.array_contains(F.array(*moves), F.col("_order")), F.lit(False))
    rejected = (asked.where(~accepted)
                .withColumn("reason",
                            F.when(F.col("_known").isNull(), F.lit("unknown_finding"))
                            .when(~F.col("new_status").isin(*STATUSES), F.lit("unknown_status"))
                            .otherwise(F.lit("disallowed_move")))
                .select("update_id", "finding_id", "new_status", "changed_by", "changed_at",
                        "reason"))
    ends = F.col("new_status").isin(*END_STATES)
    advanced = (asked.where(F.col("_order") == F.coalesce(*reversed(moves)))
                .select(F.col("finding_id").alias("id"),
                        F.col("new_status").alias("status"),
                        F.when(ends, F.col("changed_at"))
                        .otherwise(F.col("resolved_at")).alias("resolved_at"),
                        F.when(ends, F.col("notes"))
                        .otherwise(F.col("resolution_notes")).alias("resolution_notes"),
                        sum(F.col(move).isNotNull().cast("long") for move in moves).alias("accepted_updates")))
    return advanced, rejected


def apply_status_changes(findings: DataFrame, advanced: DataFrame) -> DataFrame:
    """``findings`` with the results of ``advance_status``; ``_moved`` tells which ones changed.

    The moved findings are hashed part by part: they may be too many to send to
    every task, and the wide findings need no sort.
    """
    names = ("status", "resolved_at", "resolution_notes")
    new = advanced.select("id", F.struct(*names).alias("_new")).hint("shuffle_hash")
    changed = findings.join(new, "id", "left").withColumn("_moved", F.col("_new").isNotNull())
    for name in names:
        changed = changed.withColumn(name, F.when(F.col("_moved"), F.col("_new")[name]).otherwise(F.col(name)))
    return changed.drop("_new")

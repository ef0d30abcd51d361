"""Customer address history: true address versions, daily SCD2 snapshots, the dimension.

Two histories exist. ``address_versions`` is every move the source recorded. The SCD2
snapshot is what a daily snapshot job captures: at each cutoff it sees each person's newest
committed row, and opens a version only when the address time moved forward, so two moves
between runs leave one version. ``replay_snapshots`` computes the outcome of a whole
schedule of snapshot runs in one pass; ``snapshot_step`` is one run applied to a stored
history. Both give the same table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions import surrogate_key, title_case
from agora.operators.versions import newest_per_key
from agora.plans.schedule import RunSchedule

PERSON = "customer_unique_id"
HISTORY_COLUMNS = [PERSON, "zip_code_prefix", "city", "state", "valid_from", "valid_to"]


def _clean_address(df: DataFrame) -> DataFrame:
    return df.withColumns({"city": title_case("city"), "state": F.upper("state")})


def replay_snapshots(customers_log: DataFrame, schedule: RunSchedule) -> DataFrame:
    """History after running the snapshot at every cutoff of ``schedule``.

    At a cutoff a person's state is the newest row (by ``updated_at``) committed by then.
    The state changes only at runs where a newer row becomes visible; at such a change a
    new version opens when ``address_updated_at`` is strictly greater than every earlier
    state's (the open version's time). All windows are per person on that person's rows.
    """
    person = Window.partitionBy(PERSON)
    rows = customers_log.withColumn("_run", schedule.first_run_at_or_after(F.col("committed_at"))).filter(
        F.col("_run") <= schedule.count
    )
    # Per (person, run) only the newest row that becomes visible matters: reduce map-side.
    payload = ["zip_code_prefix", "city", "state", "address_updated_at", "updated_at"]
    newest = F.max_by(F.struct(*payload), F.struct("updated_at", "committed_at"))
    per_run = rows.groupBy(PERSON, "_run").agg(newest.alias("_top")).select(PERSON, "_run", "_top.*")
    earlier_runs = person.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    per_run = per_run.withColumn("_prev_max", F.max("updated_at").over(earlier_runs))
    states = per_run.filter(F.col("_prev_max").isNull() | (F.col("updated_at") > F.col("_prev_max")))
    seq = person.orderBy("_run")
    states = states.withColumns(
        {
            "_k": F.row_number().over(seq),
            "_first_aua": F.first("address_updated_at").over(seq.rowsBetween(Window.unboundedPreceding, 0)),
            "_prev_aua": F.max("address_updated_at").over(seq.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    opens = (F.col("_k") == 1) | (
        F.col("_first_aua").isNotNull() & (F.col("address_updated_at") > F.col("_prev_aua"))
    )
    versions = states.filter(opens)
    versions = versions.withColumn("valid_from", F.col("address_updated_at")).withColumn(
        "valid_to", F.lead("valid_from").over(person.orderBy("_run"))
    )
    return _clean_address(versions).select(*HISTORY_COLUMNS)


def state_at_cutoff(customers_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Each person's newest row among rows committed by ``cutoff``."""
    visible = customers_log.filter(F.col("committed_at") <= F.lit(cutoff))
    return newest_per_key(visible, [PERSON], tiebreak=[F.col("committed_at").desc()])


def snapshot_changes(history: DataFrame, source_state: DataFrame) -> DataFrame:
    """The history rows that one snapshot run writes: versions it closes and versions it opens.

    ``source_state`` holds one row per person; ``history`` has one open version for everyone in
    it. A person seen first opens a version, and a later address time closes the open one and
    opens the next. A NULL, equal or older address time gives no rows, even if the spelling of
    the address changed.
    """
    address = F.struct(
        PERSON, "zip_code_prefix", "city", "state", F.col("address_updated_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    new = _clean_address(source_state).select(PERSON, address.alias("_new"))
    still_open = history.filter(F.col("valid_to").isNull()).select(PERSON, F.struct(*HISTORY_COLUMNS).alias("_open"))
    closed = F.col("_open").withField("valid_to", F.col("_new.valid_from"))
    rows = F.when(F.col("_open").isNull(), F.array("_new")).when(
        F.col("_new.valid_from") > F.col("_open.valid_from"), F.array(closed, F.col("_new"))
    )
    return new.join(still_open, PERSON, "left").select(F.inline(rows))


def snapshot_step(history: DataFrame, source_state: DataFrame) -> DataFrame:
    """The history after one snapshot run; the same state again returns the same history."""
    changes = snapshot_changes(history, source_state)
    same = (F.col("old.customer_unique_id") == F.col("new.customer_unique_id")) & F.col("old.valid_from").eqNullSafe(F.col("new.valid_from"))
    kept = history.alias("old").join(changes.alias("new"), same, "left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(changes)


def address_versions(customers_log: DataFrame) -> DataFrame:
    """Every person's full address history: A, B, A gives three versions.

    For each distinct address time the final spelling (newest ``updated_at``) is taken; a
    version opens when zip, trimmed upper-case state or trimmed lower-case city differ
    (null-safely) from the previous address time's row. A re-typed spelling with no new
    address time opens nothing.
    """
    person = Window.partitionBy(PERSON)
    # The final spelling per address time, reduced map-side before the per-person window.
    payload = ["zip_code_prefix", "city", "state"]
    final = F.max_by(F.struct(*payload), F.struct("updated_at", "committed_at"))
    rows = (
        customers_log.filter(F.col("address_updated_at").isNotNull())
        .groupBy(PERSON, "address_updated_at")
        .agg(final.alias("_top"))
        .select(PERSON, "address_updated_at", "_top.*")
    )
    addr = F.struct(
        F.col("zip_code_prefix").alias("z"),
        F.upper(F.trim("state")).alias("s"),
        F.lower(F.trim("city")).alias("c"),
    )
    seq = person.orderBy("address_updated_at")
    rows = rows.withColumn("_addr", addr).withColumn("_prev", F.lag("_addr").over(seq))
    rows = rows.withColumn("_k", F.row_number().over(seq))
    versions = rows.filter((F.col("_k") == 1) | ~F.col("_addr").eqNullSafe(F.col("_prev")))
    return versions.select(
        PERSON,
        F.row_number().over(seq).cast("int").alias("version_no"),
        "zip_code_prefix", "city", "state",
        F.col("address_updated_at").alias("effective_at"),
        F.lead("address_updated_at").over(seq).alias("ends_at"),
    )


def customer_state_as_of(versions: DataFrame, t: datetime) -> DataFrame:
    """Each person's address version in force at ``t``: newest ``effective_at <= t``."""
    eff = versions.filter(F.col("effective_at") <= F.lit(t))
    return newest_per_key(eff, [PERSON], version="effective_at").select(
        PERSON, "zip_code_prefix", "city", "state", "effective_at"
    )


def dim_customer(history: DataFrame) -> DataFrame:
    """One row per snapshot version with a surrogate key and a validity range.

    The key hashes the person and the true effective time. The earliest version is valid
    from 1900-01-01 so that every purchase finds a version; ``is_current`` marks the open one.
    """
    person = Window.partitionBy(PERSON)
    ordered = person.orderBy("valid_from")
    return history.select(
        surrogate_key(PERSON, "valid_from").alias("customer_sk"),
        PERSON, "zip_code_prefix", "city", "state",
        F.col("valid_from").alias("address_effective_at"),
        F.when(F.row_number().over(ordered) == 1, F.lit(datetime(1900, 1, 1)).cast("timestamp_ntz"))
        .otherwise(F.col("valid_from"))
        .alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.count(F.lit(1)).over(person).alias("version_count"),
    )


# ---- reference SQL (DuckDB) --------------------------------------------------------------

ADDRESS_VERSIONS_SQL = """WITH finals AS (
  SELECT customer_unique_id, address_updated_at, zip_code_prefix, city, state FROM customers
  WHERE address_updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id, address_updated_at ORDER BY updated_at DESC, committed_at DESC) = 1),
marked AS (
  SELECT *, lag(zip_code_prefix) OVER w AS pz, lag(upper(trim(state, ' '))) OVER w AS ps,
         lag(lower(trim(city, ' '))) OVER w AS pc, row_number() OVER w AS k
  FROM finals WINDOW w AS (PARTITION BY customer_unique_id ORDER BY address_updated_at)),
opened AS (
  SELECT * FROM marked
  WHERE k = 1 OR zip_code_prefix IS DISTINCT FROM pz OR upper(trim(state, ' ')) IS DISTINCT FROM ps
     OR lower(trim(city, ' ')) IS DISTINCT FROM pc)
SELECT customer_unique_id, (row_number() OVER w2)::INTEGER AS version_no, zip_code_prefix, city, state,
       address_updated_at AS effective_at, lead(address_updated_at) OVER w2 AS ends_at
FROM opened WINDOW w2 AS (PARTITION BY customer_unique_id ORDER BY address_updated_at)"""

"""Jobs that analyze the dependency and lineage graphs defined in the entities table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.control import FLOWS_CTE, ITEMS_CTE, read_configuration
from millrace.jobs.workspace import MORNING_RUN_TIME
from millrace.loads.configuration import ENTITIES_TABLE
from millrace.plans import dependencies
from millrace.plans.entities import build_lineage
from millrace.plans.runs import raw_gating
from millrace.sources.tables import ParquetFolder

EDGES_CTE = f"""{ITEMS_CTE},
edges AS (SELECT i.job_id, d.job_id AS awaited FROM items i JOIN load_entities d ON i.item = d.job_id::VARCHAR)"""

UPSTREAM_CTE = f"""{EDGES_CTE},
upstream AS (SELECT * FROM edges
             UNION SELECT u.job_id, e.awaited FROM upstream u JOIN edges e ON u.awaited = e.job_id)"""


def dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each entity whether any of its dependencies are completed, and whether all are.

    A single completed dependency is enough for an entity to load, so entities where ``may_load`` is true
    and ``all_completed`` is false would start with incomplete inputs.
    """
    entities = _read_entities(spark, data_dir)
    return dependencies.gate(entities, entities)


DEPENDENCY_CHECK_SQL = f"""
WITH {ITEMS_CTE}
SELECT e.job_id, count(item)::INT AS dependency_count,
       count(*) FILTER (d.status = 'Completed')::INT AS completed_count,
       (count(item) - count(d.job_id))::INT AS unknown_count,
       dependency_count = 0 OR completed_count > 0 AS may_load,
       dependency_count = completed_count AS all_completed
FROM load_entities e LEFT JOIN items i ON e.job_id = i.job_id
     LEFT JOIN load_entities d ON i.item = d.job_id::VARCHAR
GROUP BY e.job_id"""


def raw_run_gating(
    spark: SparkSession, data_dir: str, run_time: datetime = MORNING_RUN_TIME
) -> DataFrame:
    """Simulate a raw run to find which due entities load and which stay blocked as earlier loads complete.

    Assumes that no load fails. A due entity can only be unblocked by a dependency with a lower job id, or
    by a completed dependency outside the run. ``unlocked_by`` is the lowest such job id.
    """
    return raw_gating(*read_configuration(spark, data_dir), run_time)


RAW_RUN_GATING_SQL = f"""
WITH RECURSIVE {FLOWS_CTE}, {EDGES_CTE},
takers AS (SELECT job_id FROM load_entities e JOIN flows ON data_flow_fk = flow_key
           WHERE is_due AND e.is_active = 'Y' AND source_format = 'Oracle DB'),
done AS (SELECT job_id FROM load_entities LEFT JOIN flows ON data_flow_fk = flow_key
         WHERE status = 'Completed' AND is_due IS NOT TRUE),
loading AS (
    SELECT job_id FROM takers WHERE job_id NOT IN (SELECT job_id FROM items)
        OR job_id IN (SELECT job_id FROM edges WHERE awaited IN (FROM done))
    UNION SELECT e.job_id FROM loading l JOIN edges e ON e.awaited = l.job_id AND l.job_id < e.job_id
          JOIN takers t ON t.job_id = e.job_id)
SELECT t.job_id, t.job_id IN (FROM loading) AS will_load,
       min(awaited) FILTER (awaited IN (FROM done) OR awaited < t.job_id AND awaited IN (FROM loading)) AS unlocked_by
FROM takers t LEFT JOIN edges e ON t.job_id = e.job_id GROUP BY t.job_id"""


def dependency_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities into topological levels (waves) that can load in parallel.

    Each entity comes after all of its dependencies, using the minimum number of waves. Entities in or
    downstream of a cycle can never start and have a null wave.
    """
    return dependencies.waves(_read_entities(spark, data_dir))


DEPENDENCY_WAVES_SQL = f"""
WITH RECURSIVE {UPSTREAM_CTE},
sound AS (SELECT * FROM edges WHERE job_id NOT IN (
    SELECT job_id FROM upstream WHERE awaited IN (SELECT job_id FROM upstream WHERE job_id = awaited))),
depths AS (SELECT job_id, 0 AS depth FROM load_entities WHERE job_id NOT IN (SELECT job_id FROM edges)
           UNION SELECT e.job_id, depth + 1 FROM depths d JOIN sound e ON e.awaited = d.job_id)
SELECT job_id, max(depth) AS wave FROM load_entities LEFT JOIN depths USING (job_id) GROUP BY job_id"""


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with circular dependencies so that their dependency lists can be fixed.

    Returns one row per entity in a cycle, with the lowest job id and the size of its strongly connected
    component. Cycles that share an entity belong to the same component.
    """
    return dependencies.cycles(_read_entities(spark, data_dir))


DEPENDENCY_CYCLES_SQL = f"""
WITH RECURSIVE {UPSTREAM_CTE}
SELECT a.job_id, min(a.awaited) AS cycle_id, count(*) AS cycle_size
FROM upstream a JOIN upstream b ON a.awaited = b.job_id AND b.awaited = a.job_id GROUP BY a.job_id"""


def unfinished_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entities downstream of unfinished loads, each with its nearest cause, to show what to rerun.

    ``distance`` is the number of dependency hops and is 0 for the unfinished entities themselves. Ties
    between equally near causes are broken by the lowest job id.
    """
    return dependencies.unfinished_impact(_read_entities(spark, data_dir))


UNFINISHED_LOAD_IMPACT_SQL = f"""
WITH RECURSIVE {EDGES_CTE},
reached(job_id, distance, cause_job_id) USING KEY (job_id) AS (
    SELECT job_id, 0, job_id FROM load_entities WHERE status IS DISTINCT FROM 'Completed'
    UNION ALL
    SELECT e.job_id, min(r.distance) + 1, min(r.cause_job_id) FROM reached r JOIN edges e ON e.awaited = r.job_id
    WHERE e.job_id NOT IN (SELECT job_id FROM recurring.reached) GROUP BY e.job_id)
SELECT * FROM reached"""


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each target table back through the layers to its source tables and directories.

    Shows where a table's data comes from and which tables a bad source affects. Returns one row per table
    and origin, with the minimum number of hops between them.
    """
    return build_lineage(_read_entities(spark, data_dir))


TABLE_LINEAGE_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT coalesce(source_table_name, volume_details['working_dir']) AS input, target_table_name AS target
    FROM load_entities WHERE input IS NOT NULL AND target IS NOT NULL),
reached(table_name, origin_name, hops) USING KEY (table_name, origin_name) AS (
    SELECT target, input, 1 FROM links WHERE input NOT IN (SELECT target FROM links)
    UNION ALL
    SELECT DISTINCT l.target, r.origin_name, r.hops + 1 FROM reached r JOIN links l ON l.input = r.table_name
    ANTI JOIN recurring.reached s ON s.table_name = l.target AND s.origin_name = r.origin_name)
SELECT * FROM reached"""


def _read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read(ENTITIES_TABLE)

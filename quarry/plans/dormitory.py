"""Dormitory reports over room and student records.

Rooms are ``(id, name)``; students are ``(id, birthday, name, room, sex)`` where ``room``
refers to a room id that may not exist.  Ages are completed years at a fixed date.

Students are pre-aggregated per room before they meet the rooms table, so a very full room
is combined inside every task and the join only sees one row per room.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import age_years
from quarry.operators.ordered import materialize
from quarry.operators.relational import rows_at_max
from quarry.session import saved, scratch_path
from quarry.sources import files
from quarry.sources.tables import create_table, flag_bad, load_table, read_table, replace_contents

AS_OF = dt.date(2024, 1, 1)

# Declared column types of the two tables, and the maximum text lengths they imply.
ROOMS_COLUMNS = "id BIGINT, name VARCHAR(10)"
STUDENTS_COLUMNS = "id BIGINT, birthday DATE, name VARCHAR(50), room BIGINT, sex VARCHAR(1)"
ROOMS_LENGTHS = {"name": 10}
STUDENTS_LENGTHS = {"name": 50, "sex": 1}


def room_stats(students: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per distinct student room (NULL included): head count, age sum, count and
    extremes over known birthdays, and the numbers recorded exactly ``M`` and ``F``.

    Every report is derived from this aggregate, which is combined map-side, so even a room
    holding most students is reduced in every task before it moves.
    """
    age = age_years("birthday", as_of)
    return (students.groupBy("room")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(age).alias("age_sum"),
                 F.count(age).alias("age_n"),
                 F.min(age).alias("age_min"),
                 F.max(age).alias("age_max"),
                 F.count_if(F.col("sex") == "M").alias("n_m"),
                 F.count_if(F.col("sex") == "F").alias("n_f")))


def _paired(rooms: DataFrame, stats: DataFrame) -> DataFrame:
    """Room rows joined to the statistics of the students naming their id."""
    occupied = stats.where(F.col("room").isNotNull())
    return rooms.join(occupied, rooms["id"] == occupied["room"]).drop(occupied["room"])


def occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Students per room name, over students whose room matches a room id, by name."""
    return occupancy_from(rooms, room_stats(students))


def occupancy_from(rooms: DataFrame, stats: DataFrame) -> DataFrame:
    return (_paired(rooms, stats).groupBy("name").agg(F.sum("n").alias("count"))
            .orderBy(F.col("name").asc_nulls_last()))


OCCUPANCY_SQL = """
SELECT r.name, count(*) AS count
FROM rooms r JOIN students s ON s.room = r.id
GROUP BY r.name
"""


def youngest(rooms: DataFrame, students: DataFrame, as_of: dt.date = AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` room names with the lowest mean student age (NULL means last, then by name)."""
    return youngest_from(rooms, room_stats(students, as_of), k)


def youngest_from(rooms: DataFrame, stats: DataFrame, k: int = 5) -> DataFrame:
    return (_paired(rooms, stats).groupBy("name")
            .agg((F.sum("age_sum") / F.sum("age_n")).alias("average_age"))
            .orderBy(F.col("average_age").asc_nulls_last(), F.col("name").asc_nulls_last())
            .limit(k))


def age_gap(rooms: DataFrame, students: DataFrame, as_of: dt.date = AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` rooms (by id) with the widest age range; NULL ranges first, then by room."""
    return age_gap_from(rooms, room_stats(students, as_of), k)


def age_gap_from(rooms: DataFrame, stats: DataFrame, k: int = 5) -> DataFrame:
    return (_paired(rooms, stats).groupBy("id")
            .agg(F.min("name").alias("name"), (F.max("age_max") - F.min("age_min")).alias("difference"))
            .orderBy(F.col("difference").desc_nulls_first(), F.col("id").asc())
            .limit(k)
            .select(F.col("id").alias("room"), "name", F.col("difference").cast("bigint").alias("difference")))


def mixed(students: DataFrame) -> DataFrame:
    """Rooms with at least one student recorded exactly ``M`` and one exactly ``F``."""
    return mixed_from(room_stats(students))


def mixed_from(stats: DataFrame) -> DataFrame:
    return (stats.where((F.col("n_m") > 0) & (F.col("n_f") > 0))
            .select("room").orderBy(F.col("room").asc_nulls_last()))


MIXED_SQL = """
SELECT room FROM students WHERE sex = 'M'
INTERSECT
SELECT room FROM students WHERE sex = 'F'
"""


def room_count(rooms: DataFrame) -> DataFrame:
    """Number of room records, repeated rows included."""
    return rooms.agg(F.count(F.lit(1)).alias("count_rooms"))


ROOM_COUNT_SQL = "SELECT count(*) AS count_rooms FROM rooms"


def fullest(students: DataFrame) -> DataFrame:
    """Every room tied for the most student records."""
    return fullest_from(room_stats(students))


def fullest_from(stats: DataFrame) -> DataFrame:
    return rows_at_max(stats.where(F.col("room").isNotNull()), "n").select("room", F.col("n").alias("max"))


FULLEST_SQL = """
WITH c AS (SELECT room, count(*) AS n FROM students WHERE room IS NOT NULL GROUP BY room)
SELECT room, n AS max FROM c WHERE n = (SELECT max(n) FROM c)
"""


def empty(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct room ids that no student names (a NULL id matches a NULL student room)."""
    return empty_from(rooms, room_stats(students))


def empty_from(rooms: DataFrame, stats: DataFrame) -> DataFrame:
    return rooms.select(F.col("id").alias("room")).subtract(stats.select("room"))


EMPTY_SQL = """
SELECT id AS room FROM rooms
EXCEPT
SELECT room FROM students
"""


def occupancy_extremes(students: DataFrame) -> DataFrame:
    """The distinct values among the lowest and highest head counts of occupied rooms."""
    ends = (room_stats(students).where(F.col("room").isNotNull())
            .agg(F.min("n").alias("lo"), F.max("n").alias("hi")))
    return (ends.select(F.explode(F.array_distinct(F.array("lo", "hi"))).alias("occupancy"))
            .where(F.col("occupancy").isNotNull()))


OCCUPANCY_EXTREMES_SQL = """
WITH c AS (SELECT room, count(*) AS n FROM students WHERE room IS NOT NULL GROUP BY room)
SELECT min(n) AS occupancy FROM c HAVING count(*) > 0
UNION
SELECT max(n) FROM c HAVING count(*) > 0
"""


def least_occupied(students: DataFrame) -> DataFrame:
    """Every occupied room tied for the fewest student records, with its rank (always 1)."""
    occupied = room_stats(students).where(F.col("room").isNotNull())
    return rows_at_max(occupied, -F.col("n")).select(F.lit(1).alias("num"), "room", F.col("n").alias("min"))


LEAST_OCCUPIED_SQL = """
WITH c AS (SELECT room, count(*) AS n FROM students WHERE room IS NOT NULL GROUP BY room)
SELECT CAST(1 AS INTEGER) AS num, room, n AS min FROM c WHERE n = (SELECT min(n) FROM c)
"""


def orphan_students(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct (id, room) of students whose non-NULL room matches no room id."""
    return (students.where(F.col("room").isNotNull())
            .join(rooms, students["room"] == rooms["id"], "left_anti")
            .select("id", "room").distinct())


ORPHAN_STUDENTS_SQL = """
SELECT DISTINCT s.id, s.room FROM students s
WHERE s.room IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms r WHERE r.id = s.room)
"""


def room_summary(rooms: DataFrame, students: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per occupied room id: name, head count, mean age, age range and M/F mix."""
    return (_paired(rooms, room_stats(students, as_of)).groupBy("id")
            .agg(F.min("name").alias("name"),
                 F.sum("n").alias("students"),
                 (F.sum("age_sum") / F.sum("age_n")).alias("mean_age"),
                 (F.max("age_max") - F.min("age_min")).cast("bigint").alias("age_gap"),
                 ((F.sum("n_m") > 0) & (F.sum("n_f") > 0)).alias("mixed"))
            .withColumnRenamed("id", "room"))


ROOM_SUMMARY_SQL = """
SELECT r.id AS room, min(r.name) AS name, count(*) AS students,
       avg(date_part('year', age(DATE '2024-01-01', s.birthday))) AS mean_age,
       max(date_part('year', age(DATE '2024-01-01', s.birthday)))
         - min(date_part('year', age(DATE '2024-01-01', s.birthday))) AS age_gap,
       bool_or(coalesce(s.sex = 'M', false)) AND bool_or(coalesce(s.sex = 'F', false)) AS mixed
FROM rooms r JOIN students s ON s.room = r.id
GROUP BY r.id
"""


def birthday_clusters(students: DataFrame) -> DataFrame:
    """Rooms where several student records share a birthday, with the shared date, the number
    of records and of distinct ids: a check for one person entered twice under different ids.

    One grouped aggregate over (room, birthday), combined map-side; NULL rooms and birthdays
    are left out.
    """
    return (students.where(F.col("room").isNotNull() & F.col("birthday").isNotNull())
            .groupBy("room", "birthday")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("ids"))
            .where(F.col("records") > 1))


BIRTHDAY_CLUSTERS_SQL = """
SELECT room, birthday, count(*) AS records, count(DISTINCT id) AS ids FROM students
WHERE room IS NOT NULL AND birthday IS NOT NULL GROUP BY room, birthday HAVING count(*) > 1
"""


def reports(rooms: DataFrame, students: DataFrame, as_of: dt.date = AS_OF,
            stats: DataFrame | None = None) -> list[tuple[str, DataFrame]]:
    """The seven standard reports, named result1 .. result7, all from one per-room aggregate."""
    stats = room_stats(students, as_of) if stats is None else stats
    return [
        ("result1", occupancy_from(rooms, stats)),
        ("result2", youngest_from(rooms, stats)),
        ("result3", age_gap_from(rooms, stats)),
        ("result4", mixed_from(stats)),
        ("result5", room_count(rooms)),
        ("result6", fullest_from(stats)),
        ("result7", empty_from(rooms, stats)),
    ]


def export_reports(spark: SparkSession, rooms: DataFrame, students: DataFrame, directory: str,
                   fmt: str = "json", as_of: dt.date = AS_OF) -> DataFrame:
    """Write the seven reports under ``directory`` as JSON or XML; list each with its row count.

    An unknown format raises before anything is written.  The per-room aggregate is written
    once and shared by the seven reports, so the students are scanned once.  The counts are
    read back from the written files, so they confirm what landed on storage.
    """
    if fmt not in ("json", "xml"):
        raise ValueError(f"unknown export format {fmt!r}; use 'json' or 'xml'")
    named = reports(rooms, students, as_of, materialize(room_stats(students, as_of), "dorm-room-stats"))
    paths = files.export_results(named, directory, fmt)
    counted = []
    for (name, df), path in zip(named, paths):
        back = (spark.read.schema(df.schema).json(path) if fmt == "json"
                else files.read_xml(spark, path, df.schema, files.XML_EXPORT_NULL))
        counted.append(back.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report"), "n_rows"))
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out


def load(spark: SparkSession, rooms: DataFrame, students: DataFrame, database: str, location: str) -> DataFrame:
    """Create both tables with their declared types if absent and load each one whole or not at all.

    A table is replaced only when none of its records has a NULL or repeated id or an
    over-long text; otherwise it is left unchanged.  Returns the bad records of both tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    create_table(spark, f"{database}.rooms", ROOMS_COLUMNS, f"{location}/rooms")
    create_table(spark, f"{database}.students", STUDENTS_COLUMNS, f"{location}/students")
    rooms_report = load_table(spark, rooms.select("id", "name"), f"{database}.rooms", "id",
                              ROOMS_LENGTHS, scratch_path(spark, "rooms-load-report"))
    students_report = load_table(spark, students.select("id", "birthday", "name", "room", "sex"),
                                 f"{database}.students", "id", STUDENTS_LENGTHS,
                                 scratch_path(spark, "students-load-report"))
    return rooms_report.unionByName(students_report)


# Jobs over a folder of tables.

ROOM_FIELDS = "id BIGINT, name STRING"
STUDENT_FIELDS = "id BIGINT, birthday DATE, name STRING, room BIGINT, sex STRING"


def load_json(spark: SparkSession, rooms: str, students: str, database: str, location: str) -> DataFrame:
    """Load JSON files into the typed tables ``rooms`` and ``students``, each table whole or not at all.

    ``rooms`` and ``students`` are folders of files that hold one JSON array of records each.  The tables are created if absent.
    If any record of a table is bad (no id, an id that another record has too, or too long a text), the table
    keeps what it held; otherwise it holds exactly the records read.  A file that isn't valid JSON counts as a record without an id.

    Returns every record read, with ``table_name``, whether it is ``bad`` and whether its table was ``loaded``.
    """
    plan = [("rooms", rooms, ROOM_FIELDS, ROOMS_COLUMNS, ROOMS_LENGTHS), ("students", students, STUDENT_FIELDS, STUDENTS_COLUMNS, STUDENTS_LENGTHS)]
    found = []
    for name, path, fields, columns, lengths in plan:
        create_table(spark, f"{database}.{name}", columns, f"{location}/{name}")
        names = [f.split()[0] for f in fields.split(", ")]
        records = saved(flag_bad(files.read_json_array(spark, path, fields).select(*names), "id", lengths), f"{name}-records")
        loaded = records.where("bad").isEmpty()
        if loaded:
            replace_contents(spark, f"{database}.{name}", records.select(*names))
        found.append(records.withColumns({"table_name": F.lit(name), "loaded": F.lit(loaded)}))
    both = found[0].unionByName(found[1], allowMissingColumns=True)
    return both.select("table_name", "id", "name", "birthday", "room", "sex", "bad", "loaded")


JSON_LOAD_SQL = """
WITH r AS (SELECT 'rooms' AS table_name, id, name, NULL::DATE AS birthday, NULL::BIGINT AS room, NULL::VARCHAR AS sex,
                  id IS NULL OR count(*) OVER (PARTITION BY id) > 1 OR coalesce(length(name) > 10, false) AS bad FROM rooms),
s AS (SELECT 'students' AS table_name, id, name, birthday, room, sex,
             id IS NULL OR count(*) OVER (PARTITION BY id) > 1 OR coalesce(length(name) > 50, false) OR coalesce(length(sex) > 1, false) AS bad FROM students)
SELECT *, NOT bool_or(bad) OVER (PARTITION BY table_name) AS loaded FROM (SELECT * FROM r UNION ALL SELECT * FROM s)
"""


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "rooms"), read_table(spark, folder, "students")


def run_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy(*_inputs(spark, folder))


def run_youngest(spark: SparkSession, folder: str) -> DataFrame:
    return youngest(*_inputs(spark, folder))


def run_age_gap(spark: SparkSession, folder: str) -> DataFrame:
    return age_gap(*_inputs(spark, folder))


def run_mixed(spark: SparkSession, folder: str) -> DataFrame:
    return mixed(read_table(spark, folder, "students"))


def run_room_count(spark: SparkSession, folder: str) -> DataFrame:
    return room_count(read_table(spark, folder, "rooms"))


def run_fullest(spark: SparkSession, folder: str) -> DataFrame:
    return fullest(read_table(spark, folder, "students"))


def run_empty(spark: SparkSession, folder: str) -> DataFrame:
    return empty(*_inputs(spark, folder))


def run_occupancy_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy_extremes(read_table(spark, folder, "students"))


def run_least_occupied(spark: SparkSession, folder: str) -> DataFrame:
    return least_occupied(read_table(spark, folder, "students"))


def run_orphan_students(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_students(*_inputs(spark, folder))


def run_room_summary(spark: SparkSession, folder: str) -> DataFrame:
    return room_summary(*_inputs(spark, folder))


def run_birthday_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return birthday_clusters(read_table(spark, folder, "students"))


def run_export_reports(spark: SparkSession, folder: str, fmt: str = "json") -> DataFrame:
    """Export the seven reports to a new folder under the checkpoint folder."""
    return export_reports(spark, *_inputs(spark, folder), scratch_path(spark, "dorm-export"), fmt)


def run_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and load both tables into a new database under the checkpoint folder."""
    location = scratch_path(spark, "dorm-db")
    database = "dorm_" + location.rsplit("-", 1)[-1][:12]
    return load(spark, *_inputs(spark, folder), database, location)

"""Course recommendations from enrollment and activity history (implicit-feedback ALS).

Interaction strength per (student, course): 2 for an enrollment, 1 per activity row
and 1 more for a completed enrollment. ALS factorises the student × course matrix;
a student's candidates are the courses with the highest predicted preference.

Exactly ``k`` unseen courses are returned per student, fewer only when fewer unseen
courses have any interaction at all (a course nobody has touched has no factors). Every
course is considered for every student. Students are dealt out in groups, each of which
meets the factors of all courses in one task, so only the chosen courses leave it and no
list of student-course pairs is built. Within a group the courses come in order of the
length of their factors. A student is done as soon as the remaining ones are too short
to reach their ``k``-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Students of a group that shares one copy of the course factors.
GROUP_STUDENTS = 50_000
# Students and courses that are scored together; their scores stay in the processor's cache.
STUDENT_BLOCK, COURSE_BLOCK = 256, 2048
CHOSEN = pa.schema([("student_id", pa.int64()), ("course_id", pa.int64()), ("rank", pa.int32()), ("score", pa.float32())])


def interactions(silver) -> DataFrame:
    courses = silver.courses.select("course_id")
    enrolled = silver.enrollments.select(
        "student_id",
        "course_id",
        (F.lit(2.0) + (F.lower(F.trim(F.col("status"))) == "completed").cast("double")).alias("w"),
    )
    active = silver.activity.select("student_id", "course_id", F.lit(1.0).alias("w"))
    return (
        enrolled.unionByName(active)
        .filter(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
        .join(courses, "course_id", "left_semi")
        .groupBy("student_id", "course_id")
        .agg(F.sum("w").alias("strength"))
    )


def fit_als(pairs: DataFrame, rank: int = 10, max_iter: int = 10, seed: int = 42) -> ALSModel:
    als = ALS(
        userCol="student_id",
        itemCol="course_id",
        ratingCol="strength",
        implicitPrefs=True,
        rank=rank,
        maxIter=max_iter,
        regParam=0.1,
        alpha=1.0,
        coldStartStrategy="drop",
        seed=seed,
    )
    # ALS ids must be 32-bit integers; course and student ids of the platform fit.
    cast = pairs.select(
        F.col("student_id").cast("int").alias("student_id"),
        F.col("course_id").cast("int").alias("course_id"),
        "strength",
    )
    return als.fit(cast)


def _rows(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a list column, and the row of each."""
    whole = lists.combine_chunks()
    values = whole.flatten().to_numpy(zero_copy_only=False)
    return values, np.repeat(np.arange(len(whole)), whole.value_lengths().to_numpy(zero_copy_only=False))


def _leading(k: int, row: np.ndarray, score: np.ndarray, course: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each row with their courses and ranks from 0; ties go to the lower course."""
    order = np.lexsort((course, -score, row))
    row = row[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    kept = rank < k
    return row[kept], score[order][kept], course[order][kept], rank[kept]


def best_unseen(
    students: np.ndarray, courses: np.ndarray, ids: np.ndarray, seen_row: np.ndarray, seen_at: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Row, score, course and rank of the ``k`` best unseen courses of each row of ``students``.

    ``courses`` holds the factors of ``ids`` with the longest first. The row ``seen_row``
    has seen the course at position ``seen_at``.
    """
    reach = np.linalg.norm(students, axis=1) * 1.0001  # room for rounding
    lengths = np.linalg.norm(courses, axis=1)
    least = np.full(len(students), -np.inf, dtype=np.float32)
    best = tuple(np.empty(0, dtype=t) for t in (np.int64, np.float32, ids.dtype, np.int64))
    place = np.empty(len(students), dtype=np.int64)
    by_course = np.argsort(seen_at, kind="stable")
    seen_row, seen_at = seen_row[by_course], seen_at[by_course]
    for start in range(0, len(ids), COURSE_BLOCK):
        rows = np.flatnonzero(least <= reach * lengths[start])
        if not len(rows):
            break
        scores = students[rows] @ courses[start : start + COURSE_BLOCK].T
        place.fill(-1)
        place[rows] = np.arange(len(rows))
        here = slice(*np.searchsorted(seen_at, (start, start + COURSE_BLOCK)))
        at = place[seen_row[here]]
        scores[at[at >= 0], seen_at[here][at >= 0] - start] = -np.inf
        bound = least[rows]
        if start == 0 and scores.shape[1] > k:
            bound = np.partition(scores, -k, axis=1)[:, -k]
        reached = np.flatnonzero(scores.max(axis=1) >= bound)
        hit, column = np.divmod(np.flatnonzero(scores[reached] >= bound[reached, None]), scores.shape[1])
        hit = reached[hit]
        found = scores[hit, column]
        real = found > -np.inf
        if real.any():
            new = rows[hit[real]], found[real], ids[start + column[real]]
            best = _leading(k, *(np.concatenate(pair) for pair in zip(best, new)))
            full = best[3] == k - 1
            least[best[0][full]] = best[1][full]
    return best


def _recommend_group(students: pa.Table, courses: pa.Table, k: int) -> pa.Table:
    if not students.num_rows:
        return CHOSEN.empty_table()
    ids = courses["id"].to_numpy()
    factors = _rows(courses["features"])[0].reshape(len(ids), -1)
    longest = np.lexsort((ids, -np.linalg.norm(factors, axis=1)))
    ids, factors = ids[longest], factors[longest]
    by_id = np.argsort(ids)
    seen, seen_row = _rows(students["seen"])
    at = np.minimum(np.searchsorted(ids, seen, sorter=by_id), len(ids) - 1)
    known = ids[by_id[at]] == seen
    seen_at, seen_row = by_id[at[known]], seen_row[known]
    people = students["id"].to_numpy()
    tastes = _rows(students["features"])[0].reshape(len(people), -1)
    parts = []
    for start in range(0, len(people), STUDENT_BLOCK):
        of = slice(*np.searchsorted(seen_row, (start, start + STUDENT_BLOCK)))
        row, _, course, _ = best_unseen(
            tastes[start : start + STUDENT_BLOCK], factors, ids, seen_row[of] - start, seen_at[of], k
        )
        parts.append((start + row, course))
    row, course = (np.concatenate(columns) for columns in zip(*parts))
    # Products added one after the other give the same score on every processor.
    at = by_id[np.searchsorted(ids, course, sorter=by_id)]
    score = np.cumsum(tastes[row] * factors[at], axis=1, dtype=np.float32)[:, -1]
    row, score, course, rank = _leading(k, row, score, course)
    rank += 1
    return pa.table([people[row].astype("int64"), course.astype("int64"), rank.astype("int32"), score], schema=CHOSEN)


def recommend_unseen(model: ALSModel, pairs: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` unseen courses per student: student_id, course_id, rank, score."""
    seen = pairs.groupBy(F.col("student_id").cast("int").alias("id")).agg(
        F.collect_list(F.col("course_id").cast("int")).alias("seen")
    )
    groups = model.userFactors.count() // GROUP_STUDENTS + 1
    part = F.pmod(F.hash("id"), F.lit(groups))
    students = model.userFactors.join(seen, "id").withColumn("part", part)
    courses = model.itemFactors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    # Several partitions for each group, so that few tasks get more than one.
    tasks = 4 * groups
    return (
        students.repartition(tasks, "part").groupBy("part")
        .cogroup(courses.repartition(tasks, "part").groupBy("part"))
        .applyInArrow(
            lambda people, offered: _recommend_group(people, offered, k),
            "student_id bigint, course_id bigint, rank int, score float",
        )
    )


def course_recommendations(silver, k: int = 5) -> DataFrame:
    pairs = interactions(silver).cache()
    return recommend_unseen(fit_als(pairs), pairs, k)

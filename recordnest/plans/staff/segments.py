"""Cluster persons with similar skills using k-means.

Each person is a unit vector with one dimension per skill. Vectors and centroids are DataFrames with one row
per skill, so there is no limit on the number of skills overall or per person. Random initialisation performs
poorly on vectors this sparse, so segments are seeded from the skills that explain the most variance.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import KNOWLEDGE_LINES
from recordnest.execution import materialize
from recordnest.operators.keyed import lookup_join
from recordnest.plans.staff.skill_sets import get_distinct_topics

# Convergence tolerance: iteration stops once the explained variance grows by less than this fraction.
MIN_GAIN = 0.01
# Fixed-point scale. Coordinates are summed as integers so that identical skill sets get identical scores.
SCALE = 10**12
PERSON_COLUMNS = ["person_id", "skill_count"]


@dataclass(frozen=True)
class _Centroids:
    """Coordinate sums per skill and segment, plus the size and squared centroid norm of each non-empty segment."""

    sums: DataFrame
    sizes: dict[int, float]
    squared_lengths: dict[int, float]

    @property
    def explained(self) -> float:
        """Return the sum of squares explained by the centroids."""
        return sum(
            size * self.squared_lengths[segment] for segment, size in self.sizes.items()
        )


def _initialize_segments(vectors: DataFrame, count: int) -> DataFrame:
    """Seed one segment from each top skill by explained variance, and assign everyone else to segment 0."""
    explained = F.sum(F.pow("skill_count", -0.5).cast("decimal(18,9)")) ** 2 / F.count(
        "*"
    )
    ranked = (
        vectors.groupBy("topic")
        .agg(explained.alias("explained"))
        .orderBy(F.desc("explained"), "topic")
    )
    seeds = F.lit([row.topic for row in ranked.take(count - 1)]).cast("array<string>")
    return vectors.groupBy(*PERSON_COLUMNS).agg(
        F.max(F.array_position(seeds, F.col("topic"))).cast("int").alias("segment")
    )


def _compute_centroids(
    vectors: DataFrame, segments: DataFrame, count: int
) -> _Centroids:
    """Sum each segment's vectors. They are unit vectors, so their squared coordinates sum to the segment size."""

    def sum_by_segment(value: Column) -> Column:
        return F.array(
            *[
                F.sum(F.when(F.col("segment") == segment, value).otherwise(0.0))
                for segment in range(count)
            ]
        )

    coordinate = F.pow("skill_count", -0.5)
    sums = (
        lookup_join(vectors, segments.drop("skill_count"), "person_id")
        .groupBy("topic")
        .agg(
            sum_by_segment(coordinate).alias("sums"),
            sum_by_segment(coordinate * coordinate).alias("shares"),
        )
    )
    sums = materialize(sums, "centres")
    totals = (
        sums.select(
            F.posexplode(F.arrays_zip("sums", "shares")).alias("segment", "skill")
        )
        .groupBy("segment")
        .agg(
            F.rint(F.sum("skill.shares")).alias("size"),
            F.sum(F.pow("skill.sums", 2)).alias("squares"),
        )
        .filter(F.col("size") > 0)
        .collect()
    )
    return _Centroids(
        sums.drop("shares"),
        {row.segment: row.size for row in totals},
        {row.segment: row.squares / row.size**2 for row in totals},
    )


def _assign_nearest_centroid(vectors: DataFrame, centroids: _Centroids) -> DataFrame:
    """Assign each person to the nearest centroid. The distance omits the person's own norm, which is constant."""
    distances = []
    for segment, size in centroids.sizes.items():
        coordinate_sum = (
            F.sum((F.col("sums")[segment] * (SCALE / size)).cast("bigint")) / SCALE
        )
        distance = centroids.squared_lengths[segment] - 2 * coordinate_sum / F.sqrt(
            "skill_count"
        )
        distances.append(
            F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        )
    nearest = F.array_min(F.array(*distances))["segment"]
    return (
        vectors.join(centroids.sums, "topic")
        .groupBy(*PERSON_COLUMNS)
        .agg(nearest.alias("segment"))
    )


def cluster_by_skills(knowledge: DataFrame, count: int) -> DataFrame:
    """Return ``skill_count`` and a ``segment`` in ``[0, count)`` for each person with at least one skill."""
    person_skills = get_distinct_topics(knowledge)
    skill_counts = person_skills.groupBy("person_id").agg(
        F.count("*").cast("int").alias("skill_count")
    )
    vectors = materialize(
        lookup_join(person_skills, skill_counts, "person_id"), "vectors"
    )
    segments = _initialize_segments(vectors, count)
    explained = 0.0
    while (
        centroids := _compute_centroids(vectors, segments, count)
    ).explained > explained * (1 + MIN_GAIN):
        segments = _assign_nearest_centroid(vectors, centroids)
        explained = centroids.explained
    return segments


def person_segments(spark: SparkSession, data_dir: str, count: int = 12) -> DataFrame:
    """Cluster persons with similar skills, for planning teams and courses."""
    return cluster_by_skills(KNOWLEDGE_LINES.load(spark, data_dir), count)

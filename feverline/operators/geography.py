"""Geospatial analysis: incidence maps, district regions, surge clusters, and hotspots."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    desc,
    hypot,
    lit,
    monotonically_increasing_id,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from feverline.functions.aggregates import mean, total
from feverline.functions.units import per_100k
from feverline.operators.census import census_density, with_district_key
from feverline.operators.districts import correct_spellings
from feverline.primitives.joins import with_aggregates
from feverline.primitives.layout import repartition_deterministically
from feverline.primitives.proximity import cluster_events, neighbourhood_totals
from feverline.primitives.quantiles import group_medians
from feverline.sources.scratch import checkpoint, materialise_to_parquet

LOCATION_COLUMNS = ("latitude", "longitude")

# At convergence, another centroid can be closer to a district than its own by at most twice this.
_CONVERGENCE_TOLERANCE_DEGREES = 0.001

_Centroid = tuple[float, float]


def incidence_map(
    curated: DataFrame, census: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Return each district's yearly cases, deaths and cases per 100,000, with its median location.

    Census names get the same spelling corrections as the reports. Districts missing from the census
    have a null rate, because imputing a median population would put misleading values on the map.
    """
    reports = curated.dropna(subset=["district", "year"])
    populations = (
        correct_spellings(census_density(census), spellings)
        .groupBy("district")
        .agg(F.max("population").alias("population"))
    )
    totals = reports.groupBy("district", "year").agg(
        total("cases").alias("total_cases"), total("deaths").alias("total_deaths")
    )
    return (
        totals.join(populations, "district", "left")
        .withColumn("cases_per_100k", per_100k("total_cases", "population"))
        .join(
            group_medians(reports, ["district"], LOCATION_COLUMNS), "district", "left"
        )
    )


def cluster_districts(
    typed_reports: DataFrame, num_regions: int = 8, seed: int = 42
) -> DataFrame:
    """Cluster geolocated districts into k-means regions, labelled by their minimum district key.

    No region is empty. There are fewer than `num_regions` only if there are too few distinct
    locations.
    """
    geolocated = with_district_key(
        typed_reports.dropna(subset=["district", *LOCATION_COLUMNS])
    )
    totals = geolocated.groupBy("district_key").agg(total("cases").alias("total_cases"))
    districts = group_medians(geolocated, ["district_key"], LOCATION_COLUMNS).join(
        totals, "district_key"
    )
    districts = checkpoint(
        repartition_deterministically(checkpoint(districts), ["district_key"])
    )

    k = districts.select(*LOCATION_COLUMNS).distinct().limit(num_regions).count()
    centroids = _refine_centroids(
        districts, _fit_initial_centroids(districts, k, seed), k
    )
    return with_aggregates(
        districts.withColumn("region", _nearest_centroid(centroids)["index"]),
        ["region"],
        cluster=F.min("district_key"),
        centre_latitude=mean("latitude"),
        centre_longitude=mean("longitude"),
    ).drop("region")


def _fit_initial_centroids(districts: DataFrame, k: int, seed: int) -> list[_Centroid]:
    if k < 2:
        return [(0.0, 0.0)]
    points = districts.select(
        array_to_vector(array(*LOCATION_COLUMNS)).alias("features")
    )
    model = KMeans(k=k, seed=seed, maxIter=300, tol=_CONVERGENCE_TOLERANCE_DEGREES).fit(
        points
    )
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]


def _refine_centroids(
    districts: DataFrame, centroids: list[_Centroid], k: int
) -> list[_Centroid]:
    """Run Lloyd's algorithm until it converges on `k` non-empty clusters.

    Spark's KMeans may return too few centroids, leave clusters empty, or stop before converging.
    """
    while k:
        assignments = districts.withColumn("nearest", _nearest_centroid(centroids))
        regions = assignments.groupBy("nearest.index").agg(
            *[mean(axis) for axis in LOCATION_COLUMNS]
        )
        new_centroids = [tuple(location) for _, *location in sorted(regions.collect())]
        if len(new_centroids) < k:
            farthest = assignments.orderBy(
                desc("nearest.distance"), "district_key"
            ).first()
            new_centroids.append((farthest.latitude, farthest.longitude))
        elif (
            max(map(math.dist, centroids, new_centroids))
            <= _CONVERGENCE_TOLERANCE_DEGREES
        ):
            break
        centroids = new_centroids
    return centroids


def _nearest_centroid(centroids: list[_Centroid]) -> Column:
    """Return a struct with the nearest centroid's `distance` in degrees and its `index`."""
    candidates = [
        struct(
            hypot(col("latitude") - latitude, col("longitude") - longitude).alias(
                "distance"
            ),
            lit(index).alias("index"),
        )
        for index, (latitude, longitude) in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def surge_clusters(
    surges: DataFrame, max_km: float = 50.0, max_days: int = 14
) -> DataFrame:
    """Cluster each disease's surges in space and time, and add per-cluster statistics.

    Surges with a null disease, date or coordinate are excluded.
    """
    required_columns = ["disease", "date", *LOCATION_COLUMNS]
    events = surges.dropna(subset=required_columns).select(
        "record_id", "district", *required_columns
    )
    clustered = checkpoint(
        cluster_events(events, "record_id", ["disease"], max_km, max_days)
    )
    aggregates = {
        "cluster_id": F.min("record_id"),
        "cluster_reports": count("*"),
        "cluster_districts": count_distinct("district"),
        "first_date": F.min("date"),
        "last_date": F.max("date"),
    }
    enriched = with_aggregates(clustered, ["component"], **aggregates)
    return enriched.select("record_id", "disease", *aggregates)


def risk_zones(
    reports: DataFrame,
    scores: DataFrame,
    max_km: float = 50.0,
    z_threshold: float = 1.96,
) -> DataFrame:
    """Detect hotspots of neighbouring districts with unusually high scores (`ors`).

    Each district is located at the median of its reports' valid coordinates. Its `z_score` is the
    Getis-Ord statistic over the districts within `max_km`, and is null if that covers every
    district or all scores are equal. Each connected component of neighbours above `z_threshold`
    forms a `zone`, labelled by its first district in sort order.
    """
    geolocated = reports.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
    locations = group_medians(
        materialise_to_parquet(geolocated.select("district", *LOCATION_COLUMNS)),
        ["district"],
        LOCATION_COLUMNS,
    )
    scored_locations = locations.join(
        scores.select("district", "ors").dropna(), "district"
    )
    districts = with_aggregates(
        checkpoint(neighbourhood_totals(scored_locations, "ors", max_km)),
        [],
        n=count("*"),
        mean=avg("ors"),
        deviation=when(F.min("ors") < F.max("ors"), stddev_pop("ors")),
    )
    k, n = col("neighbours"), col("n")
    std_error = col("deviation") * sqrt(try_divide(k * (n - k), n - 1))
    z_score = try_divide(col("total") - k * col("mean"), std_error).alias("z_score")
    district_stats = districts.select(
        "district", *LOCATION_COLUMNS, "ors", k.alias("neighbourhood_size"), z_score
    )

    district_stats = materialise_to_parquet(
        district_stats.withColumn("node", monotonically_increasing_id())
    )
    hotspots = cluster_events(
        district_stats.filter(col("z_score") > z_threshold), "node", [], max_km, None
    )
    zones = with_aggregates(checkpoint(hotspots), ["component"], zone=F.min("district"))
    return district_stats.drop("node").join(
        zones.select("district", "zone"), "district", "left"
    )

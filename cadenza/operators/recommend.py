"""Recommenders over a table of requests: similar tracks per seed, taste
profiles per user, and the all-tracks neighbour table.

Every recommender returns one row per (key, rank) with the candidate's catalog
columns, so one job answers a whole request table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.numeric import unit
from cadenza.functions.text import query_text
from cadenza.operators.clustering import fit_from_sample
from cadenza.operators.ranking import first_ranks, with_rank
from cadenza.operators.scaling import weighted_z
from cadenza.operators.similarity import all_pairs_top_k, best_per_block, probe_top_k, ranked, unit_columns
from cadenza.schema import DEFAULT_LIST_LENGTH, TRACK_INFO, Z_FEATURES
from cadenza.session import stored

DIMS = len(Z_FEATURES)

SIMILAR_COLUMNS = [
    "query_id",
    "rank",
    "track_id",
    "track_name",
    "track_artist",
    "playlist_genre",
    "track_popularity",
    "similarity_score",
]


def list_length(n: str = "n", default: int = DEFAULT_LIST_LENGTH):
    """Requested list length: NULL means the default."""
    return F.coalesce(F.col(n), F.lit(default))


def scoring_vectors(tracks: DataFrame, weighted: bool = False) -> DataFrame:
    """Catalog rows with unit vectors `u0..u9` of (optionally weighted) z-scores."""
    base = weighted_z(tracks) if weighted else tracks
    return unit_columns(base.select(*TRACK_INFO, "row_no", *Z_FEATURES))


SIMILAR_SCHEMA = (
    "query_id long, rank int, track_id string, track_name string, track_artist string, "
    "playlist_genre string, track_popularity double, similarity_score double"
)


def similar_tracks(
    requests: DataFrame,
    seeds: DataFrame,
    vectors: DataFrame,
    default_n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """The n tracks most similar to each request's resolved seed.

    `requests` holds query_id and n; `seeds` holds query_id and the resolved
    track_id; `vectors` is `scoring_vectors(...)`. The seed itself is never
    returned; other tracks with the same title stay.
    """
    # Stored, so that Spark knows how small it is and need not shuffle the catalog to join it.
    wanted = stored(
        requests.select("query_id", list_length(default=default_n).alias("_n"))
        .where(F.col("_n") > 0)
        .join(seeds.select("query_id", "track_id"), "query_id")
    )
    # Each distinct seed is scored once, for the longest list asked of it.
    longest = wanted.groupBy("track_id").agg(F.max("_n").alias("n"))
    queries = longest.join(vectors, "track_id").select(
        F.col("row_no").alias("src"), "n", F.lit(1).alias("spare"), *[F.col(f"u{i}").alias(f"q{i}") for i in range(DIMS)]
    )
    nearest = ranked(best_per_block(queries, vectors, requests.count()).where("src <> dst"))
    lists = wanted.join(vectors.select("track_id", F.col("row_no").alias("src")), "track_id").drop("track_id").join(nearest, "src")
    return _with_tracks(lists.where(F.col("rank") <= F.col("_n")), vectors, "query_id")


def _with_tracks(lists: DataFrame, vectors: DataFrame, key: str) -> DataFrame:
    """Finished lists (key, rank, dst, score) with the columns of their tracks."""
    return lists.join(vectors.select(F.col("row_no").alias("dst"), *TRACK_INFO), "dst").select(
        key, F.col("rank").cast("int").alias("rank"), *TRACK_INFO[:4], "track_popularity", F.bround("score", 4).alias("similarity_score")
    )


def scored_by_distance(lists: DataFrame) -> DataFrame:
    """The same lists with each score worked out as one minus the cosine distance."""
    distance = F.lit(1.0) - F.col("similarity_score")
    return lists.withColumn("similarity_score", F.bround(F.lit(1.0) - distance, 4))


PROFILE_SCHEMA = "user_id long, n_resolved int, " + ", ".join(f"{c} double" for c in Z_FEATURES)


def user_profiles(resolved_likes: DataFrame, tracks: DataFrame) -> DataFrame:
    """Mean z-vector of each user's resolved positions (a track resolved by
    two positions counts twice); users without a resolved like have no row."""
    joined = resolved_likes.select("user_id", "pos", "track_id").join(tracks.select("track_id", *Z_FEATURES), "track_id")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_resolved"), *[F.avg(c).alias(c) for c in Z_FEATURES]
    )


def profile_recommendations(
    profiles: DataFrame, resolved_likes: DataFrame, vectors: DataFrame, k: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Top-k tracks per user by cosine similarity to the profile, leaving out
    the user's own resolved tracks.

    Each user's own number of such tracks is added to the list taken from a block,
    so striking them out afterwards leaves enough.
    """
    own = resolved_likes.select(F.col("user_id").alias("src"), F.col("row_no").alias("dst")).distinct()
    spare = own.groupBy("src").agg(F.count(F.lit(1)).alias("spare"))
    directions = [u.alias(f"q{i}") for i, u in enumerate(unit([F.col(c) for c in Z_FEATURES]))]
    queries = profiles.select(F.col("user_id").alias("src"), F.lit(k).alias("n"), *directions).join(spare, "src")
    pairs = best_per_block(queries, vectors, profiles.count()).join(own, ["src", "dst"], "left_anti")
    return _with_tracks(ranked(pairs).withColumnRenamed("src", "user_id"), vectors, "user_id")


def item_neighbors(vectors: DataFrame, k: int = DEFAULT_LIST_LENGTH) -> DataFrame:
    """(track_id, rank, neighbor_id, similarity_score) for every catalog track."""
    pairs = all_pairs_top_k(vectors.select("row_no", *[f"u{i}" for i in range(DIMS)]), k)
    return _neighbor_table(pairs, vectors)


def holdout_split(likes: DataFrame) -> DataFrame:
    """(user_id, pos, name, role): the highest position of each user with at
    least two positions is 'heldout', the rest 'train'."""
    w = Window.partitionBy("user_id")
    return (
        likes.withColumn("_last", F.max("pos").over(w))
        .withColumn("_count", F.count(F.lit(1)).over(w))
        .where(F.col("_count") >= 2)
        .select("user_id", "pos", "name", F.when(F.col("pos") == F.col("_last"), "heldout").otherwise("train").alias("role"))
    )


HOLDOUT_SCHEMA = "user_id long, found boolean, rank int, total int"


def holdout_evaluation(split: DataFrame, resolve_training, tracks: DataFrame, vectors: DataFrame, n: int = 20) -> DataFrame:
    """Leave-last-out hit test per user.

    `split` is `holdout_split(...)`; `resolve_training` maps the training
    likes to their resolved rows (user_id, pos, track_id, row_no). A user's
    hit is the smallest rank whose lower-cased name contains the held-out
    name, stripped and lower-cased, as a literal substring.
    """
    train = split.where(F.col("role") == "train")
    held = split.where(F.col("role") == "heldout").select("user_id", query_text(F.col("name")).alias("_held"))
    resolved = resolve_training(train)
    recs = profile_recommendations(user_profiles(resolved, tracks), resolved, vectors, n)
    hits = (
        recs.join(held, "user_id")
        .where(F.col("_held").isNotNull() & F.lower("track_name").contains(F.col("_held")))
        .groupBy("user_id")
        .agg(F.min("rank").alias("rank"))
    )
    return held.join(hits, "user_id", "left").select(
        "user_id",
        F.col("rank").isNotNull().alias("found"),
        F.col("rank").cast("int").alias("rank"),
        F.lit(n).cast("int").alias("total"),
    )


# Steps per unit of distance in which the tracks of a cluster are ranked.
CLUSTER_STEPS = 1000


def cluster_recommendations(
    requests: DataFrame, seeds: DataFrame, tracks: DataFrame, assigned: DataFrame, default_n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Other tracks of each seed's cluster, by distance to the cluster's
    centroid (not to the seed), then row_no.

    Each cluster is ranked once, and every request reads as many ranks as it
    wants tracks, plus one (the seed may be among them).
    """
    wanted = requests.select("query_id", list_length(default=default_n).alias("_n")).where(F.col("_n") > 0)
    with_seed = wanted.join(seeds.select("query_id", F.col("track_id").alias("_seed")), "query_id").join(
        assigned.select(F.col("track_id").alias("_seed"), "cluster"), "_seed"
    )
    members = assigned.join(tracks.select(*TRACK_INFO, "row_no"), "track_id")
    step = F.floor(F.col("distance_to_centroid") * CLUSTER_STEPS)
    places = with_rank(members, ["cluster"], step, [F.asc("distance_to_centroid"), F.asc("row_no")], "place")
    pairs = first_ranks(with_seed.withColumn("_reach", F.col("_n") + 1), places, ["cluster"], "_reach", "place").where(F.col("track_id") != F.col("_seed"))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("place"))).where(F.col("rank") <= F.col("_n"))
    return ranked.select(
        "query_id", F.col("rank").cast("int").alias("rank"), *TRACK_INFO[:4], "track_popularity", "distance_to_centroid"
    )


def _neighbor_table(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    ids = vectors.select("row_no", "track_id")
    return (
        pairs.join(ids.withColumnRenamed("row_no", "src"), "src")
        .join(ids.select(F.col("row_no").alias("dst"), F.col("track_id").alias("neighbor_id")), "dst")
        .select("track_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", F.bround("score", 4).alias("similarity_score"))
    )


# Cell centres are broadcast to every task and scored against every track, so
# their number is bounded (100k centres of ten doubles is 8 MB); beyond it the
# cells simply grow.
MAX_CELLS = 100_000


def approx_item_neighbors(
    vectors: DataFrame, k: int = DEFAULT_LIST_LENGTH, rows_per_cell: int = 1000, probes: int = 8, seed: int = 7
) -> DataFrame:
    """Approximate neighbour table: an inverted file over k-means cells of
    the unit vectors (about `rows_per_cell` tracks per cell), each track
    searching its `probes` nearest cells. Work grows as N * probes *
    rows_per_cell instead of N squared. The cell centres (N / rows_per_cell
    of them, ten doubles each) are broadcast."""
    spark = vectors.sparkSession
    ucols = [f"u{i}" for i in range(DIMS)]
    n = vectors.count()
    cells = max(1, min(n, MAX_CELLS, -(-n // rows_per_cell)))
    fit = fit_from_sample(vectors, cells, seed, ucols)
    norms = (fit.centroids**2).sum(1) ** 0.5
    rows = [(i, *[float(x / nrm) if nrm > 0 else 0.0 for x in c]) for i, (c, nrm) in enumerate(zip(fit.centroids, norms, strict=True))]
    centres = spark.createDataFrame(rows, "cell int, " + ", ".join(f"c{i} double" for i in range(DIMS)))
    pairs = probe_top_k(vectors.select("row_no", *ucols), centres, k, min(probes, cells))
    return _neighbor_table(pairs, vectors)

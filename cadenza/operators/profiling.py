"""Profiles of the raw export and summaries of the clean catalog.

Each profile is one aggregation pass over the table; wide one-row results are
stacked into long form with `explode(array(struct...))`, which stays inside
the same stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.numeric import exact_ratio
from cadenza.functions.quantiles import approx_quantile, exact_quantiles
from cadenza.schema import SUMMARY_COLUMNS


def _stack(wide: DataFrame, rows: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def table_shape(lines: DataFrame) -> DataFrame:
    """(position, column_name, column_type, n_rows, n_columns) per column."""
    fields = lines.schema.fields
    count = lines.agg(F.count(F.lit(1)).alias("n_rows"))
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("column_type"),
            F.col("n_rows").cast("long").alias("n_rows"),
            F.lit(len(fields)).cast("int").alias("n_columns"),
        )
        for i, f in enumerate(fields)
    ]
    return _stack(count, rows)


def null_profile(lines: DataFrame) -> DataFrame:
    """(column_name, null_count, null_pct) for every column with NULLs."""
    cols = lines.columns
    wide = lines.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_{i}").cast("long").alias("null_count"),
            exact_ratio(F.col(f"_{i}") * 100, F.col("_n"), 2).alias("null_pct"),
        )
        for i, c in enumerate(cols)
    ]
    return _stack(wide, rows).where(F.col("null_count") > 0)


def duplicate_counts(lines: DataFrame) -> DataFrame:
    """Surplus whole-row copies (ignoring line_no and ingested_at; NULLs
    compare equal) and surplus track_id copies."""
    content = [c for c in lines.columns if c not in ("line_no", "ingested_at")]
    n = lines.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("track_id").alias("ids"))
    distinct_rows = lines.select(*content).distinct().agg(F.count(F.lit(1)).alias("rows"))
    return n.crossJoin(distinct_rows).select(
        (F.col("n") - F.col("rows")).alias("duplicate_rows"), (F.col("n") - F.col("ids")).alias("duplicate_track_ids")
    )


def numeric_summary(lines: DataFrame, columns: list[str] = SUMMARY_COLUMNS, approx: bool = False) -> DataFrame:
    """count, mean, std, min, q25, q50, q75, max per column (3 places).

    Exact quartiles come from distributed selection; approximate ones from a
    one-pass sketch.
    """
    probs = [0.25, 0.5, 0.75]
    exact = None if approx else exact_quantiles(lines, columns, probs)
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c)
        if approx:
            quartiles = [approx_quantile(col, p) for p in probs]
        else:
            quartiles = [F.lit(exact[(c, p)]).cast("double") for p in probs]
        aggs += [
            F.count(col).alias(f"c{i}"),
            F.avg(col).alias(f"m{i}"),
            F.stddev_samp(col).alias(f"s{i}"),
            F.min(col).alias(f"lo{i}"),
            quartiles[0].alias(f"a{i}"),
            quartiles[1].alias(f"b{i}"),
            quartiles[2].alias(f"d{i}"),
            F.max(col).alias(f"hi{i}"),
        ]
    wide = lines.agg(*aggs)

    def r(name: str) -> Column:
        return F.bround(F.col(name).cast("double"), 3)

    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c{i}").cast("long").alias("count"),
            r(f"m{i}").alias("mean"),
            r(f"s{i}").alias("std"),
            r(f"lo{i}").alias("min"),
            r(f"a{i}").alias("q25"),
            r(f"b{i}").alias("q50"),
            r(f"d{i}").alias("q75"),
            r(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return _stack(wide, rows)


def genre_counts(lines: DataFrame) -> DataFrame:
    """Lines per non-NULL genre, ranked by count then genre text."""
    counts = lines.where(F.col("playlist_genre").isNotNull()).groupBy("playlist_genre").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc("playlist_genre"))
    return counts.select("playlist_genre", "n", F.row_number().over(w).cast("int").alias("rank"))


def approx_distinct_counts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per genre (NULL its own group): exact lines, HyperLogLog++ estimates
    of distinct tracks, artists, albums and playlists.

    Lines may be repeated: copies change no estimate, so only the line numbers are
    made distinct, and texts are not shuffled."""
    counts = lines.select(F.col("playlist_genre").alias("_genre"), "line_no").distinct().groupBy("_genre").agg(F.count(F.lit(1)).alias("lines"))
    estimates = lines.groupBy("playlist_genre").agg(
        F.approx_count_distinct("track_id", rsd).alias("n_tracks"),
        F.approx_count_distinct("track_artist", rsd).alias("n_artists"),
        F.approx_count_distinct("track_album_id", rsd).alias("n_albums"),
        F.approx_count_distinct("playlist_id", rsd).alias("n_playlists"),
    )
    same_genre = F.col("playlist_genre").eqNullSafe(F.col("_genre"))
    return estimates.join(F.broadcast(counts), same_genre).select("playlist_genre", "lines", "n_tracks", "n_artists", "n_albums", "n_playlists")


def _as_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        utc = F.to_utc_timestamp(c, F.current_timezone())
        return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return c.cast("string")


def head_preview(lines: DataFrame, rows: int = 3) -> DataFrame:
    """The first lines (lowest line_no) transposed: one row per column.
    Columns for lines that the table does not have are NULL."""
    first = lines.orderBy("line_no").limit(rows)
    fields = lines.schema.fields
    texts = first.select(F.col("line_no").alias("_k"), *[_as_text(f).alias(f"_{i}") for i, f in enumerate(fields)])
    packed = texts.agg(F.sort_array(F.collect_list(F.struct("_k", *[f"_{i}" for i in range(len(fields))]))).alias("_rows"))
    out = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            *[F.get("_rows", F.lit(j))[f"_{i}"].alias(f"value_{j + 1}") for j in range(rows)],
        )
        for i, f in enumerate(fields)
    ]
    return _stack(packed, out)


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """One row: tracks, sorted genres, popularity range and mean, artists."""
    return catalog.agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.sort_array(F.collect_set("playlist_genre")).alias("genres"),
        F.min("track_popularity").alias("popularity_min"),
        F.max("track_popularity").alias("popularity_max"),
        F.avg("track_popularity").alias("popularity_mean"),
        F.count_distinct("track_artist").alias("n_artists"),
    )


def label_dictionary(catalog: DataFrame, label: str = "playlist_genre") -> DataFrame:
    """(label, code, n): codes from 0 in ascending label order."""
    counts = catalog.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col(label).alias("label"), (F.row_number().over(Window.orderBy(label)) - 1).cast("int").alias("code"), "n"
    )


def label_encode(catalog: DataFrame, dictionary: DataFrame, label: str = "playlist_genre") -> DataFrame:
    """Attach `<label>_encoded` from the label dictionary (broadcast: one
    row per distinct label)."""
    codes = dictionary.select(F.col("label").alias(label), F.col("code").alias(f"{label}_encoded"))
    return catalog.select("track_id", label).join(F.broadcast(codes), label, "left").select("track_id", label, f"{label}_encoded")

"""The catalog built once per export and reused by every job in a session.

Cleaning and scaling read the whole export, so their results are written to
the shared checkpoint folder once (cutting the lineage) and later jobs start
from the written copies: the scaled catalog with its unit vectors, and the
trigram index used for name lookups. Each is built when a job first asks for
it, so a job that profiles the export does not wait for the catalog.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import clustering
from cadenza.operators.cleaning import clipped_catalog, drop_incomplete, median_fill_values, unclipped_catalog
from cadenza.operators.recommend import scoring_vectors
from cadenza.operators.resolve import catalog_names, gram_frequency, name_grams
from cadenza.operators.scaling import apply_scaler, fit_scaler
from cadenza.schema import FEATURES
from cadenza.session import durable, stored
from cadenza.sources.tables import identified, ingest_export, read_export, table_path

EXPORT = "playlist_tracks"


class Catalog:
    """The tables made from the lines of one export, built on first use."""

    __slots__ = ("__dict__", "_delivered")  # the tables built so far, and what they are built from

    def __init__(self, delivered: DataFrame):
        self._delivered = delivered  # the export's lines, copies included

    @cached_property
    def delivered(self) -> DataFrame:
        """The export's lines as they came, lines delivered twice included."""
        return identified(self._delivered)

    @cached_property
    def lines(self) -> DataFrame:
        """Ingested export, one row per line_no. It is not kept: each job reads and
        shuffles only the columns that it needs."""
        return ingest_export(self._delivered)

    @cached_property
    def fill_values(self) -> DataFrame:
        """One row: median_ per feature."""
        kept = drop_incomplete(self._delivered).select("line_no", "track_id", *FEATURES)
        return median_fill_values(ingest_export(kept))

    @cached_property
    def unclipped(self) -> DataFrame:
        """One filled, numbered row per track, before clipping."""
        return stored(unclipped_catalog(self.delivered, self.fill_values))

    @cached_property
    def _clean(self) -> DataFrame:
        return clipped_catalog(self.unclipped)

    @cached_property
    def scaler(self) -> DataFrame:
        """One row: mean_, sd_, scale_ per feature."""
        return durable(fit_scaler(self._clean))

    @cached_property
    def tracks(self) -> DataFrame:
        """The clean catalog with z_ columns."""
        return stored(apply_scaler(self._clean, self.scaler))

    @cached_property
    def vectors(self) -> DataFrame:
        """Track info, row_no and unit vectors u0..u9."""
        return scoring_vectors(self.tracks)

    @cached_property
    def names(self) -> DataFrame:
        """Lower-cased names for matching."""
        return catalog_names(self.tracks)

    @cached_property
    def grams(self) -> DataFrame:
        """Trigram index of the names."""
        return durable(name_grams(self.names))

    @cached_property
    def gram_freq(self) -> DataFrame:
        """Names per trigram."""
        return durable(gram_frequency(self.grams))


_BUILT: dict[tuple, Catalog] = {}


def build_catalog(raw: DataFrame) -> Catalog:
    """The catalog of the lines of one export."""
    return Catalog(raw)


def source_state(spark: SparkSession, data_dir: str) -> tuple:
    """Name, size and time of each file in a data folder. It is part of the key of
    everything kept for the folder, so changed tables give new results."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def catalog_for(spark: SparkSession, data_dir: str) -> Catalog:
    """The built catalog of a data folder, built on first use in a session."""
    path = table_path(data_dir, EXPORT)
    key = (spark.sparkContext.applicationId, path, source_state(spark, path))
    if key not in _BUILT:
        _BUILT[key] = build_catalog(read_export(spark, path))
    return _BUILT[key]


@dataclass
class Clustering:
    fit: object  # clustering.KMeansFit
    centroids: DataFrame  # fitted centres (cluster, c_<feature>...)
    assigned: DataFrame  # (track_id, cluster, distance_to_centroid)


_CLUSTERED: dict[tuple, Clustering] = {}


def clustering_for(spark: SparkSession, data_dir: str, k: int = 8, starts: int = 10) -> Clustering:
    """The catalog's k-means fit (best of `starts`), fitted on first use."""
    key = (spark.sparkContext.applicationId, table_path(data_dir, EXPORT), source_state(spark, table_path(data_dir, EXPORT)), k, starts)
    if key not in _CLUSTERED:
        tracks = catalog_for(spark, data_dir).tracks
        fit = clustering.best_fit(tracks, k=k, starts=starts)
        centroids = clustering.centroid_frame(spark, fit)
        assigned = durable(clustering.assign_clusters(tracks, centroids))
        _CLUSTERED[key] = Clustering(fit, centroids, assigned)
    return _CLUSTERED[key]


_SHARED: dict[tuple, DataFrame] = {}


def shared(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """A result several jobs reuse (resolved seeds, similar-track lists),
    built once per session and data folder and written to the checkpoint
    folder, so later jobs neither recompute it nor depend on its lineage, and
    Spark knows its size when it is joined to the catalog."""
    key = (spark.sparkContext.applicationId, data_dir, source_state(spark, data_dir), name)
    if key not in _SHARED:
        _SHARED[key] = stored(build())
    return _SHARED[key]

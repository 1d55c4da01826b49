"""The shared plan of the matching pipeline over one folder of inputs.

``Matching`` names each intermediate table once (prepared records, rules,
catalog, items, postings, vectors, ...) so that every job composes the same
lazy plans. Nothing is computed until a job's result is written or read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from taxomatch.operators import catalog as cat
from taxomatch.operators import candidates as cand
from taxomatch.operators import crosswalk as cw
from taxomatch.operators import records as rec
from taxomatch.operators import scoring as sc
from taxomatch.operators import vectors as vec
from taxomatch.operators.embedding import read_store
from taxomatch.sources import export_csv
from taxomatch.sources.storage import shared_dir
from taxomatch.sources.tables import Inputs


class Matching:
    """Lazy intermediate tables of one matching run.

    ``model`` and ``dim`` choose the embedding vectors; ``k`` is the default
    number of goods per record.
    """

    def __init__(self, spark: SparkSession, data_dir: str, model: str = vec.DEFAULT_MODEL, dim: int = vec.DEFAULT_DIM, k: int = 10):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.model = model
        self.dim = dim
        self.k = k

    # Raw inputs ---------------------------------------------------------
    @property
    def export(self) -> DataFrame:
        return self.inputs.patent_export

    @property
    def raw_rules(self) -> DataFrame:
        return self.inputs.ipc_ksic_rules

    @property
    def raw_catalog(self) -> DataFrame:
        return self.inputs.ksic_goods

    @property
    def store(self) -> DataFrame:
        return self.inputs.vector_store

    @property
    def commits(self) -> DataFrame:
        return self.inputs.store_commits

    @property
    def requests(self) -> DataFrame:
        return self.inputs.search_requests

    # Prepared tables ----------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        """record_id, src_pos, title, ipc_list."""
        return rec.prepare_records(self.export)

    @cached_property
    def rules(self) -> DataFrame:
        """src_pos, ipc_prefix, ksic_set."""
        return cw.prepare_rules(self.raw_rules)

    @cached_property
    def catalog(self) -> DataFrame:
        """src_pos, ksic5, item_text."""
        return cat.prepare_catalog(self.raw_catalog)

    @cached_property
    def mapped(self) -> DataFrame:
        """Prepared records with ksic_prefixes.

        Almost every job reads this table, often more than once, so it is
        materialised once with a reliable checkpoint in the shared folder.
        The checkpoint keeps its partitioning by record_id.
        """
        shared_dir(self.spark)
        return cw.with_ksic_prefixes(self.records, self.rules).checkpoint(eager=True)

    @cached_property
    def index(self) -> DataFrame:
        """item_id, item_text, first_pos, codes."""
        return cat.catalog_index(self.catalog)

    @cached_property
    def items(self) -> DataFrame:
        return cat.items_of(self.index)

    @cached_property
    def postings(self) -> DataFrame:
        return cat.postings_of(self.index)

    # Vectors --------------------------------------------------------------
    @cached_property
    def usable(self) -> DataFrame:
        """text_sha256, embedding, chunk_id for the current model."""
        return vec.usable_vectors(self.store, self.commits, self.model, self.dim)

    @cached_property
    def units(self) -> DataFrame:
        """text_sha256, unit: resolved vectors scaled to length 1.

        Read by both record and item vectors, so materialised once.
        """
        shared_dir(self.spark)
        return vec.unit_vectors(self.usable).checkpoint(eager=True)

    @cached_property
    def record_vectors(self) -> DataFrame:
        """record_id, unit for records whose title has a vector."""
        return vec.record_vectors(self.mapped, self.units, self.dim)

    @cached_property
    def item_vectors(self) -> DataFrame:
        return vec.item_vectors(self.items, self.units, self.dim)

    # Matching -------------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        """record_id, item_id."""
        return cand.candidate_pairs(self.mapped, self.postings)

    @cached_property
    def scoring_index(self):
        """The size-checked broadcast of item vectors and prefix lookup, or
        None when the catalog is too large to broadcast."""
        return sc.item_index(self.item_vectors, self.postings, self.dim)

    @cached_property
    def scored(self) -> DataFrame:
        """record_id, item_id, similarity for every scored candidate pair."""
        return sc.scored_candidate_pairs(self.mapped, self.postings, self.record_vectors, self.item_vectors, self.dim, index=self.scoring_index)

    def best_per_item(self, k: int) -> DataFrame:
        """The rows of ``scored`` that may be among the k best records of their item."""
        return sc.scored_candidate_pairs(self.mapped, self.postings, self.record_vectors, self.item_vectors, self.dim, index=self.scoring_index, per_item=k)

    def top(self, records: DataFrame | None = None, k=None, approx: bool = False) -> DataFrame:
        """Best goods per record: record_id, rank, item_id, item_text, similarity."""
        return sc.top_k(
            self.mapped if records is None else records,
            self.postings,
            self.record_vectors,
            self.item_vectors,
            self.items,
            k=self.k if k is None else k,
            approx=approx,
            dim=self.dim,
            index=self.scoring_index,
        )

    @cached_property
    def top10(self) -> DataFrame:
        """Every record's best k goods, materialised once: the reports that
        read the results all start from it."""
        shared_dir(self.spark)
        return self.top().checkpoint(eager=True)

    @cached_property
    def candidate_counts(self) -> DataFrame:
        """record_id, n_candidates for every prepared record."""
        shared_dir(self.spark)
        return cand.candidate_counts(self.mapped, self.postings).checkpoint(eager=True)

    def searcher(self, k: int | None = None):
        """A function ranking given mapped records against the static catalog.

        Record vectors are looked up from the records' own titles, and the
        broadcast scoring index is built once for all calls.
        """
        index = self.scoring_index

        def search(records: DataFrame) -> DataFrame:
            vectors = vec.record_vectors(records, self.units, self.dim)
            return sc.top_k(records, self.postings, vectors, self.item_vectors, self.items, k=k or self.k, dim=self.dim, index=index)

        return search


class FileMatching(Matching):
    """A ``Matching`` over raw files instead of input tables.

    ``export_path`` names the export files, ``rules_path`` and ``goods_path``
    the two crosswalk sheets, all as CSV; ``store_root`` is the folder of the
    embedding store. Every file's header is checked at once. The export is
    read once, when the records are prepared.
    """

    def __init__(self, spark: SparkSession, export_path: str, rules_path: str, goods_path: str, store_root: str, model: str = vec.DEFAULT_MODEL, dim: int = vec.DEFAULT_DIM, k: int = 10):
        super().__init__(spark, "", model, dim, k)
        self.store_root = store_root
        self._export = export_csv.read_record_export(spark, export_path, with_src_pos=True)
        sheets = export_csv.read_crosswalk_sheets(spark, rules_path, goods_path).checkpoint(eager=True)
        self._rules, self._goods = export_csv.crosswalk_tables(sheets)

    @property
    def export(self) -> DataFrame:
        return self._export

    @property
    def raw_rules(self) -> DataFrame:
        return self._rules

    @property
    def raw_catalog(self) -> DataFrame:
        return self._goods

    @property
    def store(self) -> DataFrame:
        return read_store(self.spark, self.store_root)[0]

    @property
    def commits(self) -> DataFrame:
        return read_store(self.spark, self.store_root)[1]


# Prepared plans per session and input folder, reused while the inputs are
# unchanged, so that jobs run one after another share one materialisation.
_SHARED: dict = {}


def _inputs_signature(spark: SparkSession, data_dir: str) -> tuple:
    """Paths, sizes and modification times of the input files, on any file system that Spark reads."""
    from taxomatch.sources.tables import INPUT_TABLES

    stamp = []
    for name in INPUT_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            stamp.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(stamp))


def shared_matching(spark: SparkSession, data_dir: str, model: str = vec.DEFAULT_MODEL, dim: int = vec.DEFAULT_DIM, k: int = 10) -> Matching:
    """A ``Matching`` for the folder, shared by later calls in the same
    session as long as the input files are unchanged."""
    key = (id(spark), spark.sparkContext.applicationId, data_dir, model, dim, k, _inputs_signature(spark, data_dir))
    found = _SHARED.get(key)
    if found is None:
        found = Matching(spark, data_dir, model, dim, k)
        _SHARED.clear()
        _SHARED[key] = found
    return found

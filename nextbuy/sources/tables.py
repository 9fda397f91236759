"""The marketplace input tables, each stored as ``<name>.parquet`` in a single data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextbuy.operators.embedding import WordVectors
from nextbuy.sources.outputs import load, read_table

EVENT_FIELDS = "seq long, pos int, event_type string, item_id long, search_text string, event_timestamp timestamp_ntz"

SCHEMAS = {
    "train_events": f"{EVENT_FIELDS}, item_bought long",
    "test_events": EVENT_FIELDS,
    "event_feed": f"{EVENT_FIELDS}, item_bought long",
    "item_catalog": "item_id long, title string, domain_id string, category_id string, price double,"
    " item_condition string",
    "session_lines": "line_no long, dataset string, raw_line string",
    "catalog_lines": "line_no long, raw_line string",
    "word_vectors": "lang string, word string, vector array<float>",
    "outside_recs": "recommender string, seq long, slot int, item_id long, score double",
    "session_risk": "seq long, ndcg_zero_pred double",
}


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in a data directory. Explicit schemas avoid a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's path, which may be a single file or a directory."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read one of the tables in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file stream source only accepts a single file via a glob pattern, so wrap the name in braces.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    @property
    def train(self) -> DataFrame:
        """Events of the training sessions, whose purchase is known."""
        return self.read("train_events")

    @property
    def test(self) -> DataFrame:
        """Events of the test sessions, whose purchase is to be predicted."""
        return self.read("test_events")

    @property
    def catalog(self) -> DataFrame:
        """The item catalog, with one row per item."""
        return self.read("item_catalog")

    def words(self, vectors_path: str | None = None) -> WordVectors:
        """Load the word vectors that a job stored at ``vectors_path``, defaulting to the pre-trained vectors."""
        return WordVectors.of(
            load(self.spark, vectors_path)
            if vectors_path
            else self.read("word_vectors")
        )

    def risk(self, scores_path: str | None = None) -> DataFrame:
        """Load the risk scores that a job stored at ``scores_path``, defaulting to the external scores."""
        return (
            read_table(self.spark, scores_path, "The table of risk scores")
            if scores_path
            else self.read("session_risk")
        )

    def outside_recs(self, k: int | None = None) -> DataFrame:
        """Read external recommendations with ``slot`` as ``rank``, optionally the top ``k``. May contain duplicates."""
        recs = self.read("outside_recs").withColumnRenamed("slot", "rank")
        return recs if k is None else recs.filter(col("rank").between(1, k))

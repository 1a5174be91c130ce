"""Join streaming comments with moderator decisions, regardless of arrival order.

Spark's stream-stream join would hold every comment ever seen in executor state, and send all
reviews of a heavily reviewed record to one task. Instead, both sides are stored in tables sorted
by record id, and each micro-batch runs batch joins against the files that it touches, which lets
adaptive query execution split skewed join keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barbwatch.operators.labelling import filter_decided_reviews, label_comments
from barbwatch.sources.schemas import BIGINT, BOOLEAN, DOUBLE, TIMESTAMP, build_schema
from barbwatch.sources.tables import read_if_present
from barbwatch.sources.versioned import VersionedTable
from barbwatch.streaming.runtime import start_foreach_batch, write_batch

_DECISIONS_SCHEMA = build_schema(
    review_id=BIGINT, record_id=BIGINT, reviewed_at=TIMESTAMP, toxic=BOOLEAN
)
_LABELS_SCHEMA = build_schema(record_id=BIGINT, label=DOUBLE)


class ReviewJoinState:
    """Persistent state for joining decisions with records that have ``record_schema``."""

    def __init__(self, spark: SparkSession, folder: str, record_schema: StructType):
        self._spark = spark
        self._record_schema = record_schema
        self._records = VersionedTable(
            spark, f"{folder}/records", record_schema, "record_id"
        )
        self._decisions = VersionedTable(
            spark, f"{folder}/decisions", _DECISIONS_SCHEMA, "record_id"
        )
        self._pairs_path = f"{folder}/pairs"

    def arrivals(self, records: DataFrame, reviews: DataFrame) -> DataFrame:
        """Union both streams so that they share a checkpoint. Records have a null review id."""
        return records.select(*self._record_schema.names).unionByName(
            filter_decided_reviews(reviews).select(*_DECISIONS_SCHEMA.names),
            allowMissingColumns=True,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of `arrivals` to the state and append the newly matched pairs."""
        if self._decisions.has_batch(batch_id):
            return
        is_record = col("review_id").isNull()
        new_records = batch_df.filter(is_record).select(*self._record_schema.names)
        decisions = (
            batch_df.filter(~is_record).select(*_DECISIONS_SCHEMA.names).distinct()
        )
        # Filter the history first, since only the small side of a join can be broadcast.
        existing = self._decisions.read(near=decisions).join(
            decisions, "review_id", "semi"
        )
        new_decisions = decisions.join(existing, "review_id", "anti")

        self._records.append(new_records, batch_id)
        new_decision_pairs = new_decisions.join(
            self._records.read(near=decisions), "record_id"
        )
        old_decision_pairs = self._decisions.read(near=new_records).join(
            new_records, "record_id"
        )
        write_batch(
            new_decision_pairs.unionByName(old_decision_pairs),
            self._pairs_path,
            batch_id,
        )
        # This write commits the batch, so it must be last: until then a replay finds the same pairs.
        self._decisions.append(new_decisions, batch_id)

    def pairs(self, batch_id: int | None = None) -> DataFrame:
        """Return decisions joined with their records, for all batches or only for ``batch_id``."""
        fields = {
            field.name: field.dataType
            for field in (*_DECISIONS_SCHEMA, *self._record_schema)
        }
        path = (
            self._pairs_path
            if batch_id is None
            else f"{self._pairs_path}/batch={batch_id}"
        )
        return read_if_present(self._spark, path, build_schema(**fields))


def start_review_join(
    comments: DataFrame, reviews: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that joins each decision with the keyword label of its record."""
    join_state = ReviewJoinState(comments.sparkSession, folder, _LABELS_SCHEMA)
    combined_stream = join_state.arrivals(label_comments(comments), reviews)
    return start_foreach_batch(combined_stream, join_state.absorb, folder, interval)


def read_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each decision so far with its record's keyword label and whether the two agree."""
    agrees = col("toxic") == (col("label") == 1)
    pairs = ReviewJoinState(spark, folder, _LABELS_SCHEMA).pairs()
    return pairs.select(
        "review_id", "record_id", "toxic", "label", agrees.alias("agrees")
    )

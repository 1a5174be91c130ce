"""Schemas of the standard input tables and the intermediate tables passed between stages."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_COMMENTS = build_schema(
    record_id=BIGINT,
    comment_id=BIGINT,
    dump_file=STRING,
    community=STRING,
    thread_id=BIGINT,
    author=STRING,
    created_at=TIMESTAMP,
    retrieved_at=TIMESTAMP,
    votes=BIGINT,
    controversiality=BIGINT,
    body=STRING,
)
SAMPLE_FILES = build_schema(file_id=BIGINT, file_name=STRING, content=STRING)
CLEANED_FILES = build_schema(
    file_id=BIGINT, folder=STRING, file_name=STRING, content=STRING
)
REVIEWS = build_schema(
    review_id=BIGINT,
    record_id=BIGINT,
    reviewer_id=BIGINT,
    reviewed_at=TIMESTAMP,
    toxic=BOOLEAN,
)
PREDICTION_LOG = build_schema(
    prediction_id=BIGINT,
    run_name=STRING,
    record_id=BIGINT,
    scored_at=TIMESTAMP,
    label=DOUBLE,
    score=DOUBLE,
)
LEXICONS = build_schema(lexicon=STRING, term=STRING)
SAVED_MODELS = build_schema(
    model_name=STRING, saved_at=TIMESTAMP, intercept=DOUBLE, metadata_json=STRING
)
MODEL_WEIGHTS = build_schema(
    model_name=STRING, bucket=INT, idf=DOUBLE, coefficient=DOUBLE
)
DOCUMENTS = build_schema(doc_id=BIGINT, text=STRING, lang=STRING)
DOCUMENT_LABELS = build_schema(doc_id=BIGINT, toxic=INT)
CONVERSATIONS = build_schema(conv_id=BIGINT, turn=BIGINT, role=STRING, text=STRING)

STANDARD_TABLES = {
    "raw_comments": RAW_COMMENTS,
    "sample_files": SAMPLE_FILES,
    "cleaned_files": CLEANED_FILES,
    "reviews": REVIEWS,
    "prediction_log": PREDICTION_LOG,
    "lexicons": LEXICONS,
    "saved_models": SAVED_MODELS,
    "model_weights": MODEL_WEIGHTS,
    "documents": DOCUMENTS,
    "labels": DOCUMENT_LABELS,
    "conversations": CONVERSATIONS,
}

RAW_TEXT = build_schema(body=STRING)
KEYED_RAW_TEXT = build_schema(record_id=BIGINT, body=STRING)
CLEANED_TEXT = build_schema(clean_text=STRING)
KEYED_CLEANED_TEXT = build_schema(record_id=BIGINT, clean_text=STRING)
REJECTED_FILES = build_schema(
    file_id=BIGINT, file_name=STRING, status=STRING, content=STRING
)
LABELLED_TEXT = build_schema(record_id=BIGINT, clean_text=STRING, label=DOUBLE)
FEATURES = build_schema(
    record_id=BIGINT, clean_text=STRING, label=DOUBLE, features=VectorUDT()
)
SCORES = build_schema(
    record_id=BIGINT, margin=DOUBLE, probability=DOUBLE, prediction=DOUBLE
)

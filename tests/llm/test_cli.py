import pytest
from pyspark.sql.functions import lit

from barbwatch.llm.cli import main
from barbwatch.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from barbwatch.llm.sharding import read_shards
from barbwatch.llm.token_files import read_token_files
from barbwatch.llm.unigram import decode_pieces, load_model
from barbwatch.llm.vocabularies import resolve_tokenizer_path
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, make_random_words

# Synthetic test data: a text, a prefix of it, an unrelated text, a license line and a null.
WORDS = make_random_words(1, 100)
TEXTS = [
    *map(" ".join, [WORDS, WORDS[:70], make_random_words(2, 100)]),
    "under the MIT License",
    None,
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, list(enumerate(TEXTS))).withColumn("lang", lit("aa"))
    docs.write.parquet(f"{folder}/documents")
    documents(spark, [(1, " ".join(WORDS[80:88]))], "item_id").write.parquet(
        f"{folder}/items"
    )
    return folder


@pytest.fixture
def run(tables, tmp_path):
    def run_command(name: str, *options: str) -> str:
        main([name, f"{tables}/documents", f"{tmp_path}/{name}", *options])
        return f"{tmp_path}/{name}"

    return run_command


def test_filter_commands_respect_options(spark, tables, run):
    def get_output_ids(*command):
        return sorted(row.doc_id for row in spark.read.parquet(run(*command)).collect())

    assert get_output_ids("filter-quality") == [0, 1, 2]
    assert get_output_ids("filter-language") == [0, 1, 2, 3]
    assert get_output_ids("deduplicate", "--percent", "60") == [0, 2, 3, 4]
    assert get_output_ids("decontaminate", "--benchmark", f"{tables}/items") == [
        1,
        2,
        3,
        4,
    ]


def test_report_commands_write_expected_rows(spark, run):
    spans = spark.read.parquet(run("find-licenses"))
    assert collect_sorted_rows(spans, "doc_id", "label", "first_word", "last_word") == [
        (3, "mit", 2, 3)
    ]
    scores = spark.read.parquet(run("score", "--target", "doc_id < 2"))
    assert collect_sorted_rows(scores, "doc_id", "n_tokens") == list(
        enumerate([101, 71, 101, 5, 0])
    )
    counts = spark.read.parquet(
        run("count-tokens", "--vocabulary", resolve_tokenizer_path(PIECE_MODEL))
    )
    assert collect_sorted_rows(counts, "doc_id", "n_words") == list(
        enumerate([100, 70, 100, 4, 0])
    )


def test_output_formats_round_trip(spark, run):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded = spark.read.parquet(run("encode", "--model", model_path))
    assert collect_sorted_rows(decode_pieces(encoded, load_model(model_path))) == list(
        enumerate(TEXTS)
    )
    packed_path = run(
        "pack", "--tokenizer", resolve_tokenizer_path(WORD_TOKENIZER), "--end-id", "7"
    )
    assert [row.ids[-1] for row in read_token_files(spark, packed_path).collect()] == [
        7
    ] * len(TEXTS)
    shards = read_shards(spark, run("shard", "--shards", "2"))
    assert collect_sorted_rows(shards.filter("shard < 2"), "doc_id", "text") == list(
        enumerate(TEXTS)
    )


def test_rejects_existing_output_path(spark, tables):
    with pytest.raises(SystemExit, match="already exists"):
        main(["deduplicate", f"{tables}/documents", f"{tables}/documents"])
    assert spark.read.parquet(f"{tables}/documents").count() == len(TEXTS)

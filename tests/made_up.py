"""Test data builders. All comments, insults, chat turns, names and malformed files are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barbwatch.sources.schemas import STANDARD_TABLES

START_TIME = datetime(2021, 1, 31, 22, tzinfo=timezone.utc)

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "\n",
    "123!!!",
    "[deleted]",
    "null",
    "NA",
    "body",
    "You are an IDIOT!",
    "idiots skill diet",
    "stupid,idiot",
    "k1ill 100%",
    "\u212aILL \u0130DIOT",
    "so\nstupid",
    "so\tdumb",
    "so\u00a0dumb",
    "\x0b\x0c jerk \r\n",
    "one\r\n\r\nyou idiot\r",
    " a  b ",
    "the and of",
    "see HTTPS://x.example/hate now",
    "http httpd",
    '"quoted", they said \\"',
    '""',
    "# C:\\temp\\",
    "nul\x00byte \ufeff \uffff",
    "Die Tür 😀",
    "hate hate hate fool",
]

_NON_TOXIC_WORDS = (
    "the a nice game good point thanks maybe later friend river cloud I don't".split()
)
_TOXIC_WORDS = "idiot stupid hate trash zorp blargh".split()


def timestamp_at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_comment(record_id: int, body: str | None, **overrides) -> dict:
    defaults = {
        "comment_id": record_id,
        "dump_file": "01.parquet",
        "community": "main",
        "thread_id": 1,
        "author": "ann",
        "created_at": START_TIME,
        "retrieved_at": START_TIME,
    }
    return {"record_id": record_id, "body": body, **defaults, **overrides}


def make_review(
    review_id: int, record_id: int, toxic: bool | None, minutes: float = 0
) -> dict:
    return dict(
        review_id=review_id,
        record_id=record_id,
        toxic=toxic,
        reviewed_at=timestamp_at(minutes),
    )


def make_sentence(rng: random.Random, rude: bool) -> str:
    words = rng.choices(_NON_TOXIC_WORDS, k=rng.randint(2, 9)) + rng.choices(
        _TOXIC_WORDS, k=2 * rude
    )
    rng.shuffle(words)
    return " ".join(words)


def quoted(value: str) -> str:
    can_omit_quotes = value and not set(value) & set(',"\r\n')
    return value if can_omit_quotes else '"' + value.replace('"', '""') + '"'


def make_csv_text(header: str, values, line_terminator: str = "\n") -> str:
    return "".join(
        record + line_terminator for record in [header, *map(quoted, values)]
    )


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(spark, rows, schema: StructType | str):
    """Create a DataFrame from dicts or tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema))


def write_rows(path: Path, rows: list[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every standard table to a data directory as Parquet. Omitted tables are written empty."""
    for name, schema in STANDARD_TABLES.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def _make_comments(rng: random.Random) -> list[dict]:
    bodies = EDGE_CASE_TEXTS * 2 + [
        make_sentence(rng, rng.random() < 0.4) for _ in range(340)
    ]
    rows = [
        make_comment(
            record_id=3 * i - 50,
            body=body,
            comment_id=rng.choice([7, i, i // 2, i % 5 << 30]),
            dump_file=rng.choice(
                ["2021-01.parquet", "2021-02 (b=c).parquet", "007", "Z"]
            ),
            community=rng.choice(["main", "main", "Main", "side", "", None]),
            thread_id=rng.choice([1, 1, -2, 3 << 30, None]),
            author=rng.choice(["ann", "ann", "Ann", "bo", "é", "", "[deleted]", None]),
            created_at=rng.choice(
                [None, datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc)]
                + [timestamp_at(30 * rng.randrange(90)) for _ in range(6)]
                + [timestamp_at(rng.randrange(20_000))]
            ),
            retrieved_at=timestamp_at(rng.randrange(3)),
        )
        for i, body in enumerate(bodies)
    ]
    return [*rows, make_comment(10_000, "?!", dump_file="2021-03.parquet")]


def _make_predictions(rng: random.Random, record_ids: list[int]) -> list[dict]:
    boundary_scores = [
        0.0,
        -0.0,
        0.5,
        1.0,
        0.07,
        0.29,
        0.57,
        0.3,
        math.nextafter(0.5, 1),
    ]
    rows = [
        {
            "prediction_id": i,
            "run_name": (
                run_name := rng.choice(
                    ["big", "big", "Big", "calm", "toxic", "unusable"]
                )
            ),
            "record_id": rng.choice(
                [None, -1, record_ids[0], *rng.choices(record_ids, k=3)]
            ),
            "scored_at": timestamp_at(rng.randrange(4_000)),
            "label": {"calm": 0.0, "toxic": 1.0, "unusable": -1.0}.get(
                run_name, rng.choice([0.0, 0.0, 0.0, 1.0, 1.0, None, 0.5])
            ),
            "score": rng.choice(
                [None, math.nan, -1.0, 1.5, *boundary_scores, *[rng.random()] * 9]
            ),
        }
        for i in range(700)
    ]
    return rows + rows[:40] + rows[:1] * 200


def _make_raw_files() -> list[dict]:
    values = [text for text in EDGE_CASE_TEXTS if text is not None]
    contents = [
        make_csv_text("body", values),
        make_csv_text("body", values, "\r\n"),
        'body\r\nmixed\n\n"end\r\nings"\r\n\r\nno line end idiot',
        None,
        "",
        "body",
        "body\n",
        "Body\nx\n",
        "body,other\nx,y\n",
        "\nbody\nx\n",
        "<html>Busy</html>\n",
        'body\nfine\n"cut off',
        'body\nstray " quote\n',
        'body\n"closed" early\n',
        "body\nbare,comma\n",
        "body\nlone\rreturn\n",
    ]
    return [
        {"file_id": i, "file_name": f"{i % 9}.csv", "content": content}
        for i, content in enumerate(contents)
    ]


def _make_cleaned_files() -> list[dict]:
    values = [
        "you idiot",
        "",
        "one\n \nyou idiot",
        "so\r\nstupid",
        "a\rb",
        "clean text",
        "a\tb",
    ]
    files = [
        ("run a", "part-1.csv", make_csv_text("clean_text", values)),
        ("run a", "part-2.csv", make_csv_text("clean_text", values[:2])),
        ("run a", ".part-3.csv.tmp", make_csv_text("clean_text", values)),
        ("run b", "_SUCCESS", ""),
        ("run c", "part-1.csv", ""),
        ("run c", "part-2.csv", "clean_text\n"),
    ]
    return [
        {"file_id": i, "folder": folder, "file_name": name, "content": content}
        for i, (folder, name, content) in enumerate(files)
    ]


def _make_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    params_json = '{"paramMap": {"maxIter": 10}, "defaultParamMap": {"maxIter": 100, "regParam": 0.0}}'
    metadata_by_model = {
        "lr_v3": params_json,
        "lr_v2": params_json[:20],
        "wild": None,
        "hollow": params_json,
    }
    weight_specs = {
        "lr_v3": (1, 1),
        "lr_v2": (3, 1),
        "wild": (2, 500),
        "never saved": (500, 1),
    }
    return {
        "saved_models": [
            {
                "model_name": name,
                "saved_at": timestamp_at(i),
                "intercept": -0.25,
                "metadata_json": metadata,
            }
            for i, (name, metadata) in enumerate(metadata_by_model.items())
        ],
        "model_weights": [
            {
                "model_name": name,
                "bucket": bucket,
                "idf": rng.choice([0.0, 1.0, 2.0]),
                "coefficient": scale * rng.choice([-1.0, -0.5, 0.5, 1.0]),
            }
            for name, (step, scale) in weight_specs.items()
            for bucket in range(0, 10_000, step)
        ],
    }


def _has_toxic_word(body: str | None) -> bool:
    return not set(_TOXIC_WORDS).isdisjoint((body or "").split())


def _simulate_review_decision(rng: random.Random, is_toxic: bool) -> bool | None:
    """Return a noisy moderator label: usually correct, occasionally flipped or skipped (None)."""
    return rng.choice([is_toxic] * 17 + [not is_toxic, None, None])


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    comments = _make_comments(rng)
    record_ids = [row["record_id"] for row in comments]
    toxic_ids = {row["record_id"] for row in comments if _has_toxic_word(row["body"])}
    reviewed_ids = [
        rng.choice([-1, record_ids[9], *rng.choices(record_ids, k=4)])
        for _ in range(1_200)
    ]
    reviews = [
        make_review(
            i,
            record_id,
            _simulate_review_decision(rng, record_id in toxic_ids),
            rng.randrange(2),
        )
        for i, record_id in enumerate(reviewed_ids)
    ]
    terms = {
        "insults_only": [
            "Idiot ",
            "idiot",
            "\tzorp",
            None,
            "two words",
            "id10t",
            "\u212aill",
        ],
        "Insults_only": ["the", "the"],
        "useless": [None, "", " ", "tür", "\u0130diot"],
    }
    tables = {
        "raw_comments": comments,
        "reviews": reviews + reviews[:50],
        "prediction_log": _make_predictions(rng, record_ids),
        "sample_files": _make_raw_files(),
        "cleaned_files": _make_cleaned_files(),
        "lexicons": [
            {"lexicon": name, "term": term} for name in terms for term in terms[name]
        ],
        "documents": [
            {
                "doc_id": i,
                "text": row["body"],
                "lang": rng.choice(["en", "EN", "de", None]),
            }
            for i, row in enumerate(comments)
        ],
        "labels": [
            {
                "doc_id": i,
                "toxic": {True: 1, False: 0, None: rng.choice([2, None])}[decision],
            }
            for i, decision in enumerate(
                _simulate_review_decision(rng, record_id in toxic_ids)
                for record_id in [*record_ids, -1]
            )
            if i != 70
        ],
        "conversations": [
            {
                "conv_id": i // 3 % 40,
                "turn": rng.choice([0, 1, 2, None]),
                "text": row["body"],
            }
            for i, row in enumerate(comments)
        ],
        **_make_model_tables(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}

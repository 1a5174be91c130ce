"""Shared common table expressions (CTEs) and SQL fragments for the DuckDB reference queries.

These are deliberately simple and share no logic with the Spark code, so that comparing
results provides an independent check.
"""

from barbwatch.functions.keywords import DEFAULT_KEYWORDS

KEYWORDS = str(list(DEFAULT_KEYWORDS))

# Spark's English stop words, excluding those with apostrophes, which never occur in cleaned text.
STOP_WORDS = str("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
    she her hers herself it its itself they them their theirs themselves what which who whom this
    that these those am is are was were be been being have has had having do does did doing a an
    the and but if or because as until while of at by for with about against between into through
    during before after above below to from up down in out on off over under again further then
    once here there when where why how all any both each few more most other some such no nor not
    only own same so than too very s t can will just don should now cannot could ought would
    """.split())

# Unlike Java's, DuckDB's \s does not match a vertical tab.
WHITESPACE_CHARS = r"\s\x0B"


def remove_urls(text: str) -> str:
    return f"regexp_replace(lower({text}), 'http[^{WHITESPACE_CHARS}]+', '', 'g')"


def clean_text_sql(text: str) -> str:
    return f"regexp_replace({remove_urls(text)}, '[^a-z{WHITESPACE_CHARS}]', '', 'g')"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def split_on_whitespace(text: str) -> str:
    """Build SQL to split text on each whitespace character, dropping trailing empty tokens."""
    trimmed = f"regexp_replace({text}, '[{WHITESPACE_CHARS}]+$', '')"
    return f"""CASE WHEN {text} = '' THEN [''] WHEN {trimmed} = '' THEN []
        ELSE string_split(regexp_replace({trimmed}, '[{WHITESPACE_CHARS}]', ' ', 'g'), ' ') END"""


def remove_stop_words(words: str) -> str:
    return f"list_filter({words}, lambda w: NOT list_contains({STOP_WORDS}, w))"


def to_utc(timestamp: str) -> str:
    """Build SQL to convert a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def labelled(source: str = "raw_comments", text: str = "body") -> str:
    """Build the ``labelled`` CTE: rows with non-empty clean_text, plus tokens and label."""
    return f"""
labelled AS (
    SELECT *, string_split(clean_text, ' ') AS tokens,
           list_has_any(string_split(clean_text, ' '), {KEYWORDS})::DOUBLE AS label
    FROM (SELECT *, {trim_whitespace(clean_text_sql(text))} AS clean_text FROM {source})
    WHERE clean_text <> '')"""


LABELLED = labelled()

TOKENS = """
occurrences AS (SELECT record_id, unnest(tokens) AS token FROM labelled)"""

CONTENT_WORDS = f"""
occurrences AS (
    SELECT record_id,
           unnest({remove_stop_words("regexp_extract_all(clean_text, '[a-z]+')")}) AS token
    FROM labelled)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::HUGEINT * {factor} % {2**32})::BIGINT"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"((({value}) << {bits} | ({value} >> {32 - bits})) % {2**32})"


def _murmur3_mix_block(offset: str) -> str:
    block = " + ".join(
        f"ascii(substr(token, {offset} + {i + 1}, 1)) * {256**i}" for i in range(4)
    )
    return _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


# Hash each ASCII token with MurmurHash3 x86-32 (seed 42), then take the signed hash modulo 10,000.
BUCKETS = f"""
mixed AS (
    SELECT token, xor(xor(
        list_reduce(
            list_prepend(42::BIGINT, list_transform(
                range(length(token) // 4), lambda i: {_murmur3_mix_block("4 * i")})),
            lambda h, k: ({_rotate_left_uint32("xor(h, k)", 13)} * 5 + {0xE6546B64}) % {2**32}),
        {_murmur3_mix_block("length(token) // 4 * 4")}), length(token)) AS h
    FROM (SELECT DISTINCT token FROM occurrences)),
buckets AS (
    SELECT token, (((h - (h >> 31) * {2**32}) % 10000 + 10000) % 10000)::INT AS bucket
    FROM (SELECT token, xor(h, h >> 16) AS h
    FROM (SELECT token, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h
    FROM (SELECT token, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM mixed)))),
terms AS (
    SELECT record_id, bucket, count(*)::INT AS tf
    FROM occurrences JOIN buckets USING (token) GROUP BY ALL)"""

TERMS = f"{LABELLED}, {TOKENS}, {BUCKETS}"

WEIGHTS = """
weights AS (
    SELECT *, tf * ln(((SELECT count(*) FROM labelled) + 1)
                      / (count(*) OVER (PARTITION BY bucket) + 1)) AS weight
    FROM terms)"""

# Score each labelled record with every model that has weights. Must come after the TERMS CTEs.
SCORED = """
sums AS (
    SELECT model_name, record_id, sum(tf * idf * coefficient) AS effect
    FROM terms JOIN model_weights USING (bucket) GROUP BY ALL),
usable_models AS (
    SELECT list({'model_name': model_name, 'intercept': intercept}) AS models FROM saved_models
    WHERE model_name IN (SELECT model_name FROM model_weights)),
scored AS (
    SELECT *, intercept + coalesce(effect, 0) AS margin, 1 / (1 + exp(-margin)) AS probability
    FROM (SELECT *, unnest((SELECT models FROM usable_models), recursive := true) FROM labelled)
    LEFT JOIN sums USING (model_name, record_id))"""

VERDICTS = """
verdicts AS (
    SELECT record_id, toxic AS verdict FROM reviews WHERE toxic IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY reviewed_at DESC, review_id DESC) = 1)"""

PREDICTIONS = """
predictions AS (
    SELECT DISTINCT * FROM prediction_log
    WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score))"""

USABLE_TERMS = f"""
usable_terms AS (
    SELECT DISTINCT lexicon, {trim_whitespace("lower(term)")} AS token FROM lexicons
    WHERE regexp_full_match(token, '[a-z]+') AND NOT contains(term, 'İ'))"""

_CSV_RECORD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'

# Parse a well-formed single-column CSV file into a list of non-empty values, skipping the header.
CSV_VALUES = rf"""list_filter(list_transform(
    regexp_extract_all(content, '\n({_CSV_RECORD_PATTERN})', 1),
    lambda r: CASE WHEN r LIKE '"%' THEN replace(r[2:-2], '""', '"') ELSE r END),
    lambda v: v <> '')"""

SAMPLE_VALUES = rf"""
checked_files AS (
    SELECT *, CASE
        WHEN content IS NULL THEN 'unreadable'
        WHEN NOT regexp_matches(content, '^body(\r?\n|$)') THEN 'bad_header'
        WHEN NOT regexp_full_match(content, 'body(\r?\n{_CSV_RECORD_PATTERN})*') THEN 'malformed'
        ELSE 'ok' END AS status
    FROM sample_files),
sample_values AS (
    SELECT file_id, unnest({CSV_VALUES}) AS body FROM checked_files WHERE status = 'ok')"""


def confusion_counts_sql(actual: str, predicted: str) -> str:
    """Build SQL for the confusion matrix counts (tn, fp, fn, tp) from two boolean expressions."""
    return f"""
    count(*) FILTER (NOT ({actual}) AND NOT ({predicted})) AS tn,
    count(*) FILTER (NOT ({actual}) AND ({predicted})) AS fp,
    count(*) FILTER (({actual}) AND NOT ({predicted})) AS fn,
    count(*) FILTER (({actual}) AND ({predicted})) AS tp"""


def auc_cte(source: str, group_by: str) -> str:
    """Build the ``areas`` CTE: confusion matrix counts and rank-sum AUC per group.

    ``source`` must have ``score``, ``label`` and ``flagged`` columns.
    """
    return f"""
areas AS (
    SELECT {group_by}, {confusion_counts_sql("label = 1", "flagged")},
           count(*) FILTER (label = 1) AS n_toxic, count(*) FILTER (label = 0) AS n_non_toxic,
           (sum(mid_rank) FILTER (label = 1) - n_toxic * (n_toxic + 1) / 2)
               / nullif(n_toxic * n_non_toxic, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
          FROM {source})
    GROUP BY {group_by})"""

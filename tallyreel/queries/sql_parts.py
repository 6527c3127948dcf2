"""Common table expressions (CTEs) and SQL fragments shared across queries."""

VALID_RATING_PREDICATE = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"
)

VALID_RATINGS_CTE = f"used AS (SELECT user_id, movie_id, rating FROM ratings WHERE {VALID_RATING_PREDICATE})"

VALID_EVENTS_CTE = (
    f"arrived AS (SELECT DISTINCT * FROM rating_events WHERE {VALID_RATING_PREDICATE})"
)

SAMPLING_HASH_EXPR = "('0x' || substr(md5('1:' || user_id || ':' || movie_id), 1, 8))::BIGINT / 4294967296"


def build_split_ctes(train_fractions: dict[str, float]) -> str:
    """Build the ``splits``, ``train``, ``test``, ``means`` and ``scoreable`` CTEs.

    ``train_fractions`` maps each split name to its training fraction.
    """
    values = ", ".join(
        f"('{name}', {fraction}::DOUBLE)" for name, fraction in train_fractions.items()
    )
    return f"""
    {VALID_RATINGS_CTE},
    splits (split, fraction) AS (VALUES {values}),
    train AS (SELECT split, used.* FROM used JOIN splits ON {SAMPLING_HASH_EXPR} < fraction),
    test AS (SELECT DISTINCT split, used.* FROM used JOIN splits ON {SAMPLING_HASH_EXPR} >= fraction),
    means AS (SELECT split, movie_id, avg(rating) AS mean FROM train GROUP BY ALL),
    scoreable AS (
        SELECT * FROM test JOIN means USING (split, movie_id)
        SEMI JOIN train USING (split, user_id))
    """


ONE_SPLIT_CTES = build_split_ctes({"80/20": 0.8})

TWO_SPLIT_CTES = build_split_ctes({"80/20": 0.8, "70/30": 0.7})

F1_EXPR = "coalesce(2 * precision_at_k * recall_at_k / nullif(precision_at_k + recall_at_k, 0), 0)"


def tokenize_sql(expr: str) -> str:
    """Return SQL that tokenizes ``expr`` into a list of lowercase words without punctuation."""
    whitespace = r"\t-\r\x{85}\p{Z}"
    normalized_expr = (
        rf"lower(regexp_replace({expr}, '[^\p{{L}}\p{{N}}_{whitespace}]', '', 'g'))"
    )
    return f"regexp_extract_all({normalized_expr}, '[^{whitespace}]+')"


WORDS_CTE = f"words AS (SELECT file_id, unnest({tokenize_sql('line')}) AS word FROM corpus_lines)"

WORD_COUNTS_CTES = (
    f"{WORDS_CTE}, counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)"
)


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a 64-bit integer, yielding null if it is invalid."""
    return f"try_cast(regexp_extract({trim_sql(expr)}, '^[+-]?[0-9]+$') AS BIGINT)"


PARSED_INTEGERS_CTE = f"""
    parsed_integers AS (
        SELECT *, {parse_integer_sql("line")} AS n, n IS NOT NULL AS is_valid FROM integer_lines)"""

PARSED_SALARIES_CTE = f"""
    parsed_salaries AS (
        SELECT *, fields[1] AS department, {parse_integer_sql("fields[2]")} AS salary,
               salary IS NOT NULL AS is_valid
        FROM (SELECT *, string_split(line, ' ') AS fields FROM salary_lines))"""

PARSED_RATINGS_CTE = rf"""
    parsed_ratings AS (
        SELECT *, {parse_integer_sql("fields[1]")} AS movie_id, {parse_integer_sql("fields[3]")} AS user_id,
               try_cast({trim_sql("fields[2]")} AS DOUBLE) AS rating,
               movie_id IS NOT NULL AND user_id IS NOT NULL
               AND regexp_full_match({trim_sql("fields[2]")}, '([+-]?[0-9]+(\.[0-9]+)?)?')
               AS is_valid
        FROM (SELECT *, string_split(line, ',') AS fields FROM rating_lines))"""

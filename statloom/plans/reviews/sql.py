"""DuckDB SQL equivalents of the text analysis queries."""

_TOKENS = r"unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}'))"
_COUNTS = f"SELECT doc_id, term, count(*) AS n FROM (SELECT doc_id, {_TOKENS} AS term FROM documents) GROUP BY ALL"
_REVIEWS = """
SELECT doc_id, source, coalesce(quality = 1, false) AS positive
FROM documents JOIN labels USING (doc_id) WHERE text IS NOT NULL
"""
_PRIOR = "ln(nullif(count(*) FILTER (positive), 0) / nullif(count(*) FILTER (NOT positive), 0))"

REVIEWER_RATES = f"""
SELECT source, count(*) AS reviews, count(*) FILTER (positive) / count(*) AS positive_rate, count(*) > 100 AS prolific,
    CASE WHEN prolific THEN row_number() OVER (PARTITION BY prolific ORDER BY positive_rate DESC, source)
    END::INT AS prolific_place
FROM ({_REVIEWS}) WHERE source IS NOT NULL GROUP BY source
"""

BAG_OF_WORDS = f"""
SELECT doc_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, n
FROM (SELECT * FROM ({_COUNTS}) QUALIFY count(*) OVER (PARTITION BY term) >= 3)
"""

DOCUMENT_FREQUENCY_CURVE = f"""
SELECT doc_frequency, count(*) AS terms, (sum(count(*)) OVER (ORDER BY doc_frequency))::BIGINT AS cum_terms,
    sum(count(*)) OVER (ORDER BY doc_frequency) / sum(count(*)) OVER () AS cum_share
FROM (SELECT count(*) AS doc_frequency FROM ({_COUNTS}) GROUP BY term) GROUP BY doc_frequency
"""

TFIDF = f"""
WITH frequencies AS (
    SELECT doc_id, term, n AS tf, count(*) OVER (PARTITION BY term) AS df FROM ({_COUNTS})
    WHERE term NOT IN ('and', 'for', 'in', 'is', 'it', 'of', 'that', 'the', 'to', 'with')
), weighted AS (SELECT *, tf * (ln((1 + (SELECT count(text) FROM documents)) / (1 + df)) + 1) AS raw FROM frequencies)
SELECT * EXCLUDE (raw), raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM weighted
"""

NAIVE_BAYES_MODEL = f"""
WITH vocabulary AS (
    SELECT term, sum(n * positive::INT)::BIGINT AS n_pos, sum(n * (NOT positive)::INT)::BIGINT AS n_neg
    FROM ({_COUNTS}) JOIN ({_REVIEWS}) USING (doc_id) GROUP BY term HAVING count(*) >= 3
)
SELECT *, ln((n_pos + 1) / sum(n_pos + 1) OVER ()) AS log_p_pos, ln((n_neg + 1) / sum(n_neg + 1) OVER ()) AS log_p_neg,
    (SELECT {_PRIOR} FROM ({_REVIEWS})) AS log_prior_odds
FROM vocabulary
"""

NAIVE_BAYES_TUNE = f"""
WITH reviews AS MATERIALIZED (SELECT *, ntile(5) OVER (ORDER BY doc_id) AS fold FROM ({_REVIEWS})),
counts AS MATERIALIZED (SELECT * FROM ({_COUNTS}) JOIN reviews USING (doc_id)),
trials AS (SELECT alpha, unnest(range(1, 6)) AS held FROM (SELECT unnest([0.1, 1, 5, 10, 50]::DOUBLE[]) AS alpha)),
priors AS (SELECT alpha, held, {_PRIOR} AS prior FROM trials LEFT JOIN reviews ON fold <> held GROUP BY ALL),
smoothed AS (
    SELECT alpha, held, term, sum(n * positive::INT) + alpha AS pos, sum(n * (NOT positive)::INT) + alpha AS neg
    FROM trials JOIN counts ON fold <> held GROUP BY alpha, held, term HAVING count(*) >= 3
), models AS (
    SELECT alpha, held AS fold, term, ln(pos / sum(pos) OVER w) - ln(neg / sum(neg) OVER w) AS evidence
    FROM smoothed WINDOW w AS (PARTITION BY alpha, held)
), evidence AS (
    SELECT alpha, doc_id, sum(n * evidence) AS evidence FROM counts JOIN models USING (fold, term) GROUP BY ALL
), margins AS (
    SELECT alpha, prior, (prior + coalesce(evidence, 0)) * CASE WHEN positive THEN 1 WHEN NOT positive THEN -1 END AS m
    FROM priors LEFT JOIN reviews ON fold = held LEFT JOIN evidence USING (alpha, doc_id)
), scores AS (
    SELECT alpha, CASE WHEN count(prior) = count(*) THEN sum((m - abs(m)) / 2 - ln(1 + exp(-abs(m)))) / 5 END
        AS mean_log_likelihood
    FROM margins GROUP BY alpha
)
SELECT *, mean_log_likelihood IS NOT NULL AND row_number() OVER (ORDER BY mean_log_likelihood DESC, alpha) = 1 AS best
FROM scores
"""

PREDICTIVE_TERMS = f"""
WITH sides AS (
    SELECT *, unnest(['positive', 'negative']) AS side, unnest([-1, 1]) * (n_pos + 1) / (n_neg + 1) AS lean
    FROM ({NAIVE_BAYES_MODEL}) WHERE log_prior_odds IS NOT NULL
)
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY lean, term))::INT AS place, term, n_pos, n_neg,
    1 / (1 + exp(log_p_neg - log_p_pos - log_prior_odds)) AS p_positive
FROM sides QUALIFY place <= 10
"""

DOCUMENT_SCORES = f"""
WITH evidence AS (
    SELECT doc_id, sum(n) AS known, sum(n * (log_p_pos - log_p_neg)) AS evidence
    FROM ({_COUNTS}) JOIN ({NAIVE_BAYES_MODEL}) USING (term) GROUP BY doc_id
), scores AS (
    SELECT doc_id, coalesce(known, 0)::BIGINT AS known_tokens,
        (SELECT {_PRIOR} FROM ({_REVIEWS})) + coalesce(evidence, 0) AS log_odds
    FROM documents LEFT JOIN evidence USING (doc_id)
)
SELECT *, log_odds > 0 AS predicted FROM scores
"""

WORST_ERRORS = f"""
SELECT positive, (row_number() OVER (
        PARTITION BY positive ORDER BY round(log_odds, 6) * CASE WHEN positive THEN 1 ELSE -1 END, doc_id
    ))::INT AS place, doc_id, log_odds, predicted <> positive AS misclassified
FROM ({DOCUMENT_SCORES}) JOIN ({_REVIEWS}) USING (doc_id) WHERE log_odds IS NOT NULL QUALIFY place <= 5
"""

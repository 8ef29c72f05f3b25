"""DuckDB SQL reference queries for steps shared by multiple jobs.

The SQL modules favor simplicity, using global windows and dense joins that the Spark jobs
avoid, so that the tests compare two independent implementations.
"""

CLASSES = "(VALUES ('cause'), ('treat'), ('neutral'))"
PRECEDENCE_CLASS = "CASE WHEN is_treat = 1 THEN 'treat' WHEN is_cause = 1 THEN 'cause' ELSE 'neutral' END"
LABEL_CODE = """CASE WHEN isnan(is_cause) OR isnan(is_treat) THEN 2
                     WHEN is_cause < 1 AND is_treat > 0 THEN 1
                     WHEN is_cause > 0 AND is_treat < 1 THEN 0 ELSE 2 END"""
CROWD_LABEL = "CASE WHEN crowd < 0 THEN 0 ELSE 1 END"

NAMED_SENTENCES = (
    f"SELECT id, sentence, {PRECEDENCE_CLASS} AS label FROM relation_sentences"
)
CODED_SENTENCES = f"SELECT id, sentence, {LABEL_CODE} AS label FROM relation_sentences"
FLAGGED_SENTENCES = """
    SELECT 'cause' AS relation, id, sentence, is_cause::INT AS label, disease_doid
    FROM relation_sentences WHERE is_cause IN (0, 1)
    UNION ALL
    SELECT 'treat', id, sentence, is_treat::INT, disease_doid FROM relation_sentences WHERE is_treat IN (0, 1)"""
LATEST_SENTENCES = """
    SELECT * FROM incoming_sentences
    QUALIFY row_number() OVER (PARTITION BY sentence_id ORDER BY received_at DESC) = 1"""
DEDUPLICATED_STEPS = """
    SELECT run_id, step, network, epoch, train_loss, valid_loss, logged_at FROM training_log
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC) = 1"""
NOUN_LEMMAS = """
    SELECT form, first(lemma ORDER BY length(lemma), lemma) AS lemma
    FROM lemma_lexicon WHERE pos = 'noun' GROUP BY form"""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_WORD = r"[\p{L}\p{N}_]+(?:[-.''][\p{L}\p{N}_]+)*"


def tokens(text: str) -> str:
    """Extract word and punctuation tokens."""
    return f"regexp_extract_all(coalesce({text}, ''), '{_WORD}|[^{WHITESPACE_CHARS}]')"


def word_tokens(text: str) -> str:
    """Extract word tokens only."""
    return f"regexp_extract_all(coalesce({text}, ''), '{_WORD}')"


def lowercased(items: str) -> str:
    """Lowercase each item in a list."""
    return f"list_transform({items}, lambda item: lower(item))"


def words(text: str) -> str:
    """Split text on spaces and drop empty tokens."""
    return f"list_filter(string_split({text}, ' '), lambda piece: piece != '')"


def word_terms(text: str) -> str:
    """Extract lowercased tokens of two or more word characters."""
    return (
        rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"
    )


def spaced_terms(text: str) -> str:
    """Lowercase text and split it on whitespace and punctuation other than apostrophes."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), '(?:''|[^[:punct:]{WHITESPACE_CHARS}])+')"


def basic_terms(text: str) -> str:
    """Tokenize text into lowercased words and basic punctuation."""
    cleaned_text = f"""regexp_replace(replace(lower(coalesce({text}, '')), '"', ''), '<br />|;|:', ' ', 'g')"""
    return rf"regexp_extract_all(regexp_replace({cleaned_text}, '([''.,()!?])', ' \1 ', 'g'), '[^{WHITESPACE_CHARS}]+')"


def cleaned(text: str) -> str:
    """Lowercase text, remove digits, ASCII punctuation and standalone ASCII letters, and collapse whitespace."""
    stripped = (
        rf"lower(regexp_replace(coalesce({text}, ''), '[\p{{Nd}}[:punct:]]', '', 'g'))"
    )
    segments = (
        rf"regexp_extract_all({stripped}, '[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+')"
    )
    filtered = f"coalesce(array_to_string(list_filter({segments}, lambda run: NOT regexp_full_match(run, '[a-z]')), ''), '')"
    return f"trim(regexp_replace({filtered}, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def normalized(query: str, lowercase: bool = False) -> str:
    """Normalize a query's ``sentence`` column by removing stop words and lemmatizing nouns."""
    token_list = (
        lowercased(word_tokens("original")) if lowercase else word_tokens("original")
    )
    return f"""
    WITH raw AS MATERIALIZED ({query}),
    listed AS (SELECT original, {token_list} AS forms FROM (SELECT DISTINCT sentence AS original FROM raw)),
    placed AS (SELECT original, unnest(forms) AS form, generate_subscripts(forms, 1) AS place FROM listed),
    rewritten AS (
        SELECT original, string_agg(coalesce(lemma, form), ' ' ORDER BY place) AS result
        FROM placed LEFT JOIN ({NOUN_LEMMAS}) USING (form)
        WHERE form NOT IN (SELECT word FROM stop_words) GROUP BY original)
    SELECT raw.* REPLACE (coalesce(result, '') AS sentence) FROM raw LEFT JOIN rewritten ON sentence = original"""


def with_word_terms(query: str) -> str:
    """Replace ``sentence`` with ``terms``: the word terms of its lowercased, normalized text."""
    return f"SELECT * EXCLUDE (sentence), {word_terms('sentence')} AS terms FROM ({normalized(query, lowercase=True)})"


def shuffle_rank(seed: int, id_column: str = "id", within: str = "NULL") -> str:
    """Compute each row's 1-based rank, ordered by a seeded hash of its id."""
    return f"row_number() OVER (PARTITION BY {within} ORDER BY md5('{seed}:' || {id_column}), {id_column})"


def three_way(query: str, id_column: str = "id") -> str:
    """Add a ``split`` column that assigns each row to train, dev or test."""
    rank = shuffle_rank(2022, id_column)
    n = "count(*) OVER ()"
    return f"""
    SELECT *, CASE WHEN {rank} <= 8 * {n} // 10 THEN 'train'
                   WHEN {rank} <= 8 * {n} // 10 + {n} // 10 THEN 'dev' ELSE 'test' END AS split
    FROM ({query})"""


def with_holdout_split(query: str, seed: int = 1024) -> str:
    """Add a ``split`` column that assigns each row to train or test."""
    return f"SELECT *, if({shuffle_rank(seed)} <= 4 * count(*) OVER () // 5, 'train', 'test') AS split FROM ({query})"


def _apportion_fifth(size_column: str) -> str:
    """Allocate 20% of each group across its classes using the largest remainder method."""
    total = f"sum({size_column}) OVER (PARTITION BY part)"
    return f"""
        SELECT * EXCLUDE (places, whole, remainder),
            whole + (row_number() OVER (PARTITION BY part ORDER BY remainder DESC, label)
                     <= places - sum(whole) OVER (PARTITION BY part))::INT AS {size_column}_fifth
        FROM (SELECT *, ({total} + 4) // 5 AS places,
                     coalesce(places * {size_column} // nullif({total}, 0), 0) AS whole,
                     places * {size_column} % nullif({total}, 0) AS remainder
              FROM {size_column}_sizes)"""


def with_stratified_split(
    query: str, id_column: str = "id", within: str = "0", balanced: bool = False
) -> str:
    """Add a stratified ``split`` column. Only the split sizes are guaranteed, not the row assignments."""
    sample_size = "min(n) OVER (PARTITION BY part)" if balanced else "n"
    return f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY part, label ORDER BY {id_column}) AS rank
        FROM (SELECT *, {within} AS part FROM ({query}))),
    drawn_sizes AS (SELECT *, {sample_size} AS drawn FROM (SELECT part, label, count(*) AS n FROM ranked GROUP BY ALL)),
    rest_sizes AS (SELECT *, drawn - drawn_fifth AS rest FROM ({_apportion_fifth("drawn")}))
    SELECT ranked.* EXCLUDE (part, rank),
        CASE WHEN rank <= rest - rest_fifth THEN 'train' WHEN rank <= rest THEN 'valid'
             WHEN rank <= drawn THEN 'test' ELSE 'unused' END AS split
    FROM ranked JOIN ({_apportion_fifth("rest")}) USING (part, label)"""


def rates(tp: str, predicted: str, support: str) -> str:
    """Compute the ``precision``, ``recall`` and ``f1`` columns."""
    precision, recall = (
        f"coalesce({tp} / nullif({total}, 0), 0)" for total in (predicted, support)
    )
    f1 = f"coalesce(2 * {precision} * {recall} / nullif({precision} + {recall}, 0), 0)"
    return f'{precision} AS "precision", {recall} AS recall, {f1} AS f1'


def class_report(predictions: str, classes: str | None = None) -> str:
    """Compute support, precision, recall and F1 per ``label``, by default for all actual or predicted classes."""
    classes = classes or "(SELECT label FROM judged UNION SELECT predicted FROM judged)"
    return f"""
    WITH judged AS MATERIALIZED ({predictions}),
    tallies AS (
        SELECT name, count(*) FILTER (label = name) AS support, count(*) FILTER (predicted = name) AS guesses,
            count(*) FILTER (label = name AND predicted = name) AS hits
        FROM {classes} AS classes(name) LEFT JOIN judged ON true GROUP BY name)
    SELECT name AS label, support, {rates("hits", "guesses", "support")} FROM tallies"""


def best_scores(scores: str) -> str:
    """Select the row with the highest ``score`` per ``id``; ties at six decimals go to the lowest ``predicted``."""
    return f"""
    SELECT * FROM ({scores})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, predicted) = 1"""

"""Small synthetic corpora for the tests."""

import random
import string

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    id row n key size draw rate copies weight group label found scan document kept score vote host path x digest
    text_hash replacements kind value block first by_id tile shard
""".split()


def generate_text(
    seed: int, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def perturb_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank, very short and very long texts, ties and duplicates."""
    rows = [
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        (3, " \t\n ", None, "b"),
        (4, "x", "en", None),
        (5, generate_text(5, 60_000), "en", "a"),
        (6, "z" * 200_000, None, None),
        (7, generate_text(7, 80), "en", "b"),
        (7, generate_text(7, 80), "en", "b"),
        (8, generate_text(7, 80), "en", "c"),
        (None, generate_text(9, 40), "en", "c"),
        (-10, "Ünï 漢字 😀 \x00 \r\n 12", None, ""),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]

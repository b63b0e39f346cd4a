import string
from itertools import pairwise

import pytest

from statloom.llm import fingerprints
from tests.llm.corpus import perturb_text, generate_text
from tests.support import rows


def mix_hash(value):
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def hash_to_base64_char(chunk, salt):
    words = [
        (int.from_bytes(chunk[offset : offset + 8], "little"), len(chunk) - offset)
        for offset in range(0, len(chunk), 8)
    ]
    total = sum(
        mix_hash((word * 0x9E3779B97F4A7C15 + mix_hash(remaining)) % 2**64)
        for word, remaining in words
    )
    return (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/")[
        mix_hash((total + salt) % 2**64) >> 58
    ]


def plain_fingerprint(text):
    """Compute the reference fingerprint with a byte-by-byte rolling hash."""
    data = text.encode()
    hashes = {}
    window = 0
    block_size = 3
    for end, byte in enumerate(data, 1):
        window = window >> 16 << 8 | byte << 56
        if end >= 7:
            hashes[end] = ((window ^ window >> 32) + 1) * 0x9E3779B97F4A7C15 % 2**64
    while 64 * block_size < len(data):
        block_size *= 2

    def compute_signature(size):
        triggers = [end for end, value in hashes.items() if value < 2**64 // size]
        boundaries = [
            end
            for previous, end in pairwise([-size, *triggers])
            if end - previous > size // 2
        ]
        return "".join(
            hash_to_base64_char(
                (data + b"\n")[offset : min(offset + 2 * size, end)], 2 * size + step
            )
            for start, end in pairwise([0, *boundaries, len(data) + 1])
            for step, offset in enumerate(range(start, end, 2 * size))
        )

    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def reference_similarity(*digests):
    def compare_signatures(left, right):
        min_match_len = max(3, min(7, len(left) // 3, len(right) // 3))
        costs = list(range(len(right) + 1))
        for i, left_char in enumerate(left, 1):
            prev_costs, costs = costs, [i]
            for j, right_char in enumerate(right):
                costs.append(
                    min(
                        costs[-1] + 1,
                        prev_costs[j + 1] + 1,
                        prev_costs[j] + (left_char != right_char),
                    )
                )
        has_common_substring = any(
            left[offset : offset + min_match_len] in right
            for offset in range(len(left) - min_match_len + 1)
        )
        return has_common_substring * (1 - costs[-1] / max(len(left), len(right)))

    left_sigs, right_sigs = (
        {int(size): fine, 2 * int(size): coarse}
        for size, fine, coarse in (digest.split(":") for digest in digests)
    )
    return max(
        (
            compare_signatures(left_sigs[size], right_sigs[size])
            for size in left_sigs.keys() & right_sigs.keys()
        ),
        default=0,
    )


def test_fingerprint_matches_reference_regardless_of_row_position(texts):
    samples = [
        "",
        "short",
        "exactly",
        "é漢😀" * 40,
        "ab " * 900,
        *(generate_text(size, size) for size in (3, 30, 300, 3000)),
    ]
    actual = rows(
        texts(*samples, *reversed(samples))
        .coalesce(1)
        .select("doc_id", fingerprints.fingerprint("text"))
    )
    digests = [value for _, value in actual]
    assert digests == digests[::-1]
    assert digests[: len(samples)] == list(map(plain_fingerprint, samples))


def test_similarity_decreases_with_fraction_changed(table):
    text = generate_text(1, 900)
    other = generate_text(2, 900)
    versions = [
        text,
        perturb_text(text, 0, 1),
        text[:3600] + other[3600:],
        text + " " + other[:3000],
        other,
        generate_text(3, 9),
    ]
    pairs_df = table(
        "n int, text string, other string",
        *[(n, text, version) for n, version in enumerate(versions)],
    )
    result_df = fingerprints.compare_texts(pairs_df, "text", {"other": "other"})
    similarities = dict(rows(result_df, "n", "near_other"))
    expected = [
        reference_similarity(plain_fingerprint(text), plain_fingerprint(version))
        for version in versions
    ]
    assert list(similarities.values()) == pytest.approx(expected)
    assert (
        similarities[0] == 1
        and similarities[1] > 0.9
        and similarities[4] == similarities[5] == 0
    )
    assert similarities[2] == pytest.approx(2 / 3, abs=0.15) and similarities[
        3
    ] == pytest.approx(2 / 3, abs=0.15)


def test_repetitive_texts_match_edited_versions_but_not_each_other(table):
    repetitive_texts = [
        (f"{generate_text(seed, 1 + seed % 3)} " * 2000)[:4500] for seed in range(300)
    ]
    cases = [
        (text, text[:3000] + generate_text(n, 400)[:1500], repetitive_texts[n - 1])
        for n, text in enumerate(repetitive_texts)
    ]
    versions_df = table("text string, edit string, other string", *cases)
    result_df = fingerprints.compare_texts(
        versions_df, "text", {"edit": "edit", "other": "other"}
    )
    edit_similarities, other_similarities = zip(
        *rows(result_df, "near_edit", "near_other")
    )
    assert min(edit_similarities) > 0.3 and max(other_similarities) == 0


def test_only_compatible_block_sizes_are_compared(table):
    cases = {
        ("6:abcdefghij:klmnop", "6:abcdefghXY:qrstuv"): 0.8,
        ("6:zzzz:abcdefghij", "12:abcdefghiX:yy"): 0.9,
        ("12:abcdefghiX:yy", "6:zzzz:abcdefghij"): 0.9,
        ("6:abcdefghij:klmnop", "24:abcdefghij:klmnop"): 0.0,
        ("6:aXcXeXgXiX:k", "6:abcdefghij:k"): 0.0,
        ("3:a:b", None): None,
    }
    actual = (
        table("a string, b string", *cases)
        .withColumn("near", fingerprints.fingerprint_similarity("a", "b"))
        .collect()
    )
    assert {(row.a, row.b): row.near for row in actual} == cases


def test_handles_edge_case_rows_and_empty_input(awkward, empty):
    result_df = fingerprints.compare_texts(
        awkward.withColumnRenamed("x", "fingerprint"), "text", {"self": "text"}
    )
    actual = rows(result_df, "doc_id", "fingerprint", "near_self")
    digests = {doc_id: value for doc_id, value, _ in actual}
    assert len(actual) == awkward.count() and {
        similarity for *_, similarity in actual
    } == {1.0}
    assert (
        digests[1] == digests[2]
        and digests[7] == digests[8]
        and max(map(len, digests.values())) < 140
    )
    assert rows(fingerprints.compare_texts(empty, "text", {})) == []

import pytest

from statloom.llm.manifest import (
    Manifest,
    verify_against_manifest,
    build_manifest,
    build_inclusion_proofs,
)
from tests.llm import merkle
from tests.llm.corpus import SCHEMA, make_edge_case_rows
from tests.support import rows


def documents(*sizes):
    """Build rows in language groups of the given sizes, with names that sort differently in UTF-8 and UTF-16."""
    names = [None, "", "en", "～", "😀", *map(str, range(len(sizes)))]
    langs = [name for name, size in zip(names, sizes) for _ in range(size)]
    return [
        (n * 7919 % 1009 - 500, f"Text {n} é", lang, "web", n)
        for n, lang in enumerate(langs)
    ]


def collect_audit_rows(manifest, docs):
    return [
        (*row[:3], row.proof and list(map(tuple, row.proof)), *row[4:])
        for row in verify_against_manifest(manifest, docs).collect()
    ]


@pytest.mark.parametrize("sizes", [(1,), (8,), (1, 1), (9, 1, 64, 65, 2, 1, 1, 1, 513)])
def test_roots_and_proofs_match_in_memory_reference(table, sizes):
    docs, (root, expected) = table(
        SCHEMA, *documents(*sizes)
    ), merkle.build_expected_manifest(documents(*sizes))
    manifest = build_manifest(docs.repartition(3))
    assert manifest.root == root
    assert sorted(collect_audit_rows(manifest, docs)) == sorted(
        (*row, root, True) for row in expected
    )


def test_saved_manifest_detects_modified_and_unknown_rows(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("statloom.workspace.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("statloom.llm.manifest._BROADCAST_DEPTH", 0)
    original = documents(20, 3)
    build_manifest(table(SCHEMA, *original)).save(str(tmp_path))
    manifest, (root, expected) = Manifest.load(
        spark, str(tmp_path)
    ), merkle.build_expected_manifest(original)
    # Simulate an edited text, a row moved to another group, and a row that is not in the manifest.
    updated = [
        original[0],
        (original[1][0], "text 1 é", *original[1][2:]),
        (*original[2][:2], "fr", *original[2][3:]),
    ]
    actual = {
        row[0]: row[-2:]
        for row in collect_audit_rows(
            manifest, table(SCHEMA, *updated, (9999, "new", None, None, 3))
        )
    }
    proofs = {doc_id: proof for doc_id, *_, proof in expected}
    roots = {
        row[0]: merkle.compute_root_from_proof(merkle.leaf_of(row), proofs[row[0]])
        for row in updated
    } | {9999: None}
    assert actual == {
        doc_id: (computed_root, computed_root == root)
        for doc_id, computed_root in roots.items()
    }
    assert [verified for _, verified in actual.values()].count(True) == 1
    invalid_addresses = table(
        "address string, proof string",
        (None, "mine"),
        ("177", "mine"),
        ("15", "mine"),
        ("x", "mine"),
    )
    assert set(
        rows(
            build_inclusion_proofs(manifest, invalid_addresses),
            "leaf",
            "subroot",
            "proof",
        )
    ) == {(None, None, None)}


def test_verifies_edge_case_rows_and_handles_empty_input(awkward, empty):
    root, expected = merkle.build_expected_manifest(make_edge_case_rows())
    manifest = build_manifest(awkward)
    actual = collect_audit_rows(manifest, awkward)
    assert manifest.root == root and manifest.leaves.count() == len(actual) == len(
        expected
    )
    assert all(row[:4] in expected and row[4:] == (root, True) for row in actual)
    empty_manifest = build_manifest(empty)
    assert (
        empty_manifest.root is None
        and collect_audit_rows(empty_manifest, empty)
        == collect_audit_rows(manifest, empty)
        == []
    )
    assert {row[1:] for row in collect_audit_rows(empty_manifest, awkward)} == {
        (None, None, None, None, False)
    }


def test_deduplicates_identical_subtrees(table):
    duplicates = documents(1) * 128
    manifest = build_manifest(table(SCHEMA, *duplicates))
    assert (
        manifest.root == merkle.build_expected_manifest(duplicates)[0]
        and manifest.nodes.count() == 3
    )
    assert (
        rows(verify_against_manifest(manifest, table(SCHEMA, *duplicates)), "verified")
        == [(True,)] * 128
    )

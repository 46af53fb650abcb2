"""Tests for iterative operators: connected components, taint propagation and uniqueness validation."""

import random
from collections import defaultdict

import pytest

from tablewarden import workspace
from tablewarden.operators import uniqueness
from tablewarden.operators.graphs import connected_components
from tablewarden.operators.taint import trace_taint
from tablewarden.operators.uniqueness import CHUNK_WRITES, validate_batch_uniqueness
from tablewarden.sources.literals import create_literal_df
from tests import brute_force
from tests.helpers import column, make_log_entry, make_change_log_df, rows

WRITES_SCHEMA = (
    "seq bigint, batch_id bigint, row_id bigint, deletes boolean, value string"
)


def collect_verdicts(spark, writes, chunk_size):
    return sorted(
        rows(
            validate_batch_uniqueness(
                create_literal_df(spark, writes, WRITES_SCHEMA), chunk_size
            ).drop("position")
        )
    )


def test_connected_components_handles_chain_star_cycle_and_self_loop(spark):
    edges = [(n, n + 1) for n in range(150)] + [(1000, 1001 + n) for n in range(80)]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        connected_components(create_literal_df(spark, edges, "a int, b int"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(
        map(sorted, nodes_by_component.values())
    ) == brute_force.find_connected_components(edges)


def test_taint_propagates_only_to_later_writes_via_shortest_path(spark):
    batch_row_pairs = [
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 2),
        (4, 2),
        (4, 3),
        (5, 3),
        (6, 3),
        (6, 1),
        (7, 9),
    ]
    entries = [
        make_log_entry(
            seq, "DELETE", row_id, batch=batch_id, by="bad" if batch_id == 2 else "app"
        )
        for seq, (batch_id, row_id) in enumerate(batch_row_pairs)
    ]
    other_table_entry = make_log_entry(50, "DELETE", 1, table_name="pets")
    tainted_df = trace_taint(
        make_change_log_df(spark, [*entries, other_table_entry]), "bad"
    )
    assert sorted(rows(tainted_df)) == [(2, 0), (3, 1), (4, 2), (5, 3), (6, 1)]


def test_taint_propagates_through_long_chain_to_hot_row(spark, folder, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: folder)
    first_batch_id, chain_length = 2**60, 20
    chain = [
        make_log_entry(
            2 * hop + offset + 1,
            "DELETE",
            hop + offset,
            batch=first_batch_id + hop,
            by="app" if hop else "bad",
        )
        for hop in range(chain_length)
        for offset in (0, 1)
    ]
    pre_taint_entry = make_log_entry(0, "DELETE", chain_length - 1, batch=1)
    hot_row_entries = [
        make_log_entry(seq, "DELETE", chain_length) for seq in range(1000, 3000)
    ]
    tainted_df = trace_taint(
        make_change_log_df(
            spark, [pre_taint_entry, *chain, *chain[-3:], *hot_row_entries]
        ),
        "bad",
    )
    expected = [(batch_id, chain_length) for batch_id in range(1000, 3000)] + [
        (first_batch_id + hop, hop) for hop in range(chain_length)
    ]
    assert sorted(rows(tainted_df)) == expected
    assert len(folder.children()) == 1


@pytest.mark.parametrize("chunk_writes", [CHUNK_WRITES, 40])
def test_batch_validation_matches_sequential_replay(spark, chunk_writes):
    rng = random.Random(5)
    values = ["hot"] * 6 + list("abcdefghij") + [None]
    # IDs above 2**53 would lose precision if converted to floating point. Batches are interleaved.
    writes = [
        (
            seq,
            2**60 - (seq + rng.randrange(3)) // 2,
            2**60 + rng.randrange(8),
            rng.random() < 0.2,
            rng.choice(values),
        )
        for seq in range(220)
    ]
    assert collect_verdicts(spark, writes, chunk_writes) == sorted(
        brute_force.replay_with_unique_constraint(writes)[0]
    )


def test_validates_batches_larger_than_chunk_size(spark):
    batches = [
        [(row_id, f"v{row_id}") for row_id in range(12)] + [(99, "taken")],
        [(row_id, f"v{(row_id + 1) % 12}") for row_id in range(12)],
        [(row_id, f"w{row_id}") for row_id in range(11)] + [(11, "taken")],
        [(50, "w3")],
        [(51, "v3")],
    ]
    flattened = [
        (batch_id, row_id, False, value)
        for batch_id, batch in enumerate(batches)
        for row_id, value in batch
    ]
    writes = [(seq, *write) for seq, write in enumerate(flattened)]
    assert [committed for *_, committed in collect_verdicts(spark, writes, 4)] == [
        True,
        True,
        False,
        True,
        False,
    ]


def test_cross_chunk_conflicts_replay_only_dependent_batches(
    spark, folder, monkeypatch
):
    # Each batch conflicts with the previous one, so batches alternate between committed and rejected.
    chain = [
        (batch_id, 2 * batch_id + offset, False, f"v{batch_id + offset}")
        for batch_id in range(4)
        for offset in (0, 1)
    ]
    unrelated_writes = [
        (100 + offset, 100 + offset, False, "apart") for offset in (0, 1)
    ]
    writes = [(seq, *write) for seq, write in enumerate(chain + unrelated_writes)]
    replayed_batches = []
    original_play_parts = uniqueness._play_parts

    def spy_play_parts(parts_df, *args):
        replayed_batches.append(set(column(parts_df.where("NOT held"), "batch_id")))
        return original_play_parts(parts_df, *args)

    monkeypatch.setattr(workspace, "shared_folder", lambda _: folder)
    monkeypatch.setattr(uniqueness, "_play_parts", spy_play_parts)
    assert collect_verdicts(spark, writes, 2) == sorted(
        brute_force.replay_with_unique_constraint(writes)[0]
    )
    assert len(replayed_batches) > 2 and all(
        batch_ids <= {2, 3} for batch_ids in replayed_batches[1:]
    )
    assert len(folder.children()) == 2

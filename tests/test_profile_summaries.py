"""Test that stored profiles are summarized without shuffling their rating arrays."""

from reelwords.jobs.deliveries import get_profile_table
from reelwords.operators.profiles import part_totals, summarize_profiles
from reelwords.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, get_query_plan


def test_summaries_span_parts_and_versions_and_shuffle_only_totals(spark, tmp_path):
    profile_table = get_profile_table(spark, str(tmp_path))
    entry_a = ("A", 5, "War")
    entry_b = ("B", 2, None)
    null_entry = (None, None, None)
    changes = {
        "history": [
            (1, 0, 2, [entry_a, entry_b]),
            (2, 0, 1, [entry_a]),
            (3, 0, 1, [null_entry]),
        ],
        "delivery": [
            (1, 1, 1, [entry_a]),
            (2, 0, 2, [null_entry, entry_a, entry_a]),
            (4, 0, 1, [entry_b]),
        ],
    }
    for change_id, parts in changes.items():
        rows = [
            (user, "F", 25, 1, part, len(entries), n_new, entries)
            for user, part, n_new, entries in parts
        ]
        profile_table.upsert(
            create_local_dataframe(spark, rows, profile_table.schema),
            change_id,
            shuffle=False,
        )

    current_df = profile_table.read(derived=part_totals())
    assert_same_rows(
        summarize_profiles(current_df, profile_table.read_change("delivery")),
        [
            (1, 3, 1, 12, 2, "updated"),
            (2, 3, 2, 10, 1, "updated"),
            (3, 1, 0, 0, 0, "unchanged"),
            (4, 1, 1, 2, 1, "inserted"),
        ],
    )
    plan_nodes = get_query_plan(current_df.select("user_id", *part_totals())).split(
        "\n\n"
    )
    shuffles = [node for node in plan_nodes if ") Exchange" in node]
    assert shuffles and not any("ratings#" in node for node in shuffles)

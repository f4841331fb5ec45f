"""Communities against the same votes counted in plain Python, and against groups that the test builds."""

from __future__ import annotations

from collections import Counter, defaultdict

from tallgrass import queries
from tallgrass.operators.communities import VOTES, communities
from tallgrass.sources.tables import Warehouse


def expected_communities(pairs) -> dict:
    of_item, of_member = defaultdict(set), defaultdict(set)
    for member, item in pairs:
        if member is not None and item is not None:
            of_item[item].add(member)
            of_member[member].add(item)
    label, before = {member: member for member in of_member}, None

    def first(votes: Counter):
        return min(votes, key=lambda candidate: (-votes[candidate], candidate))

    while label != before:
        before = dict(label)
        items = {item: first(Counter(label[m] for m in members)) for item, members in of_item.items() if len(members) > 1}
        for member, own in of_member.items():
            votes = Counter()
            for item in own & items.keys():
                votes[items[item]] += VOTES // len(of_item[item])
            label[member] = first(votes) if votes else member
    # A member that shares nothing is alone, even if others have taken its name as their label.
    label = {m: (name, m if not of_member[m] & items.keys() else None) for m, name in label.items()}
    groups = defaultdict(list)
    for member, name in label.items():
        groups[name].append(member)
    return {member: (min(groups[name]), len(groups[name])) for member, name in label.items()}


def found_communities(df) -> dict:
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: (r[1], r[2]) for r in rows}


def test_groups_stay_apart_although_all_share_an_item(spark):
    pairs = [(f"{group}{i}", f"{group}-{item}") for group in "abc" for i in range(12) for item in range(8) if (i + item) % 4]
    pairs += [(f"{group}{i}", "common") for group in "abc" for i in range(12)]
    pairs += [("alone", "own"), (None, "common"), ("a1", None), ("a1", "common")]
    rows = spark.createDataFrame(pairs, "member string, item string")
    found = found_communities(communities(rows.repartition(7)))
    assert found == {**{f"{group}{i}": (f"{group}0", 12) for group in "abc" for i in range(12)}, "alone": ("alone", 1)}
    assert found == expected_communities(pairs) == found_communities(communities(rows.coalesce(1)))
    assert communities(rows.limit(0)).collect() == []


def test_creatures_equal_votes_counted_one_by_one(spark, odd):
    learned = Warehouse.from_folder(spark, odd).moves.select("learned_by", "move_id").distinct().collect()
    assert found_communities(queries.creature_communities(spark, odd)) == expected_communities([tuple(r) for r in learned])

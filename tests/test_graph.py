import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from daytally.graph import propagation
from daytally.graph.components import connected_components
from daytally.graph.spread import compute_message_spread
from daytally.graph.suggestions import find_candidate_groups, suggest_contacts
from daytally.graph.triangles import count_triangles
from daytally.sources.dataset import read_messages
from daytally.storage import Workspace
from tests.compare import sort_rows, collect_sorted_rows
from tests.metering import tasks_of
from tests.rows import at, create_logs, message


@pytest.fixture
def messages(spark, awkward_data):
    return read_messages(spark, awkward_data)


def count_links(messages_df) -> Counter:
    pairs = collect_sorted_rows(messages_df.select("user_id", "receiver_id"))
    return Counter(pair for pair in pairs if None not in pair and pair[0] != pair[1])


def build_contacts(links: Counter) -> dict:
    contacts = defaultdict(dict)
    for (sender, receiver), weight in links.items():
        if (receiver, sender) in links:
            contacts[sender][receiver] = weight + links[receiver, sender]
    return contacts


def test_pagerank_matches_reference_implementation(messages):
    links = count_links(messages)
    users = {user for pair in links for user in pair}
    out_weights = Counter(sender for sender, _ in links.elements())
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(20):
        dangling_mass = sum(
            score for user, score in scores.items() if not out_weights[user]
        )
        next_scores = dict.fromkeys(users, (0.15 + 0.85 * dangling_mass) / len(users))
        for (sender, receiver), weight in links.items():
            next_scores[receiver] += (
                0.85 * scores[sender] * weight / out_weights[sender]
            )
        scores = next_scores
    assert dict(
        collect_sorted_rows(propagation.compute_pagerank(messages))
    ) == pytest.approx(scores, rel=1e-12)


def test_communities_match_reference_label_propagation(messages):
    contacts = build_contacts(count_links(messages))
    labels = {user: user for user in contacts}

    def select_label(user):
        votes = Counter({labels[user]: max(contacts[user].values())})
        for contact, weight in contacts[user].items():
            votes[labels[contact]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    for _ in range(10):
        labels = {user: select_label(user) for user in contacts}
    sizes = Counter(labels.values())
    expected = sort_rows((user, label, sizes[label]) for user, label in labels.items())
    assert collect_sorted_rows(propagation.detect_communities(messages)) == expected


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(1000).selectExpr("id AS src", "id + 1 AS dst")
    components_df = connected_components(chain_df.union(spark.sql("SELECT -2L, -1L")))
    assert collect_sorted_rows(
        components_df.groupBy("component_id", "component_size").count()
    ) == [(-2, 2, 2), (0, 1001, 1001)]


def test_triangle_count_scales_to_high_degree_hub(spark):
    hub_edges_df = spark.range(1, 200_001).selectExpr("0L AS src", "id AS dst")
    chain_edges_df = spark.range(1, 200_000).selectExpr("id AS src", "id + 1 AS dst")
    hub_df = count_triangles(hub_edges_df.union(chain_edges_df)).where("user_id = 0")
    assert collect_sorted_rows(hub_df.select("contacts", "triangles")) == [
        (200_000, 199_999)
    ]


def test_message_spread_follows_only_time_respecting_paths(spark):
    edges = [
        ("09:00", 1, 2),
        ("12:00", 1, 3),
        ("10:00", 2, 3),
        ("11:00", 3, 4),
        ("09:00", 2, 5),
        ("13:00", 4, 1),
    ]
    logs = create_logs(
        spark,
        messages=[
            message(at(time), sender, receiver) for time, sender, receiver in edges
        ],
    )
    reached = collect_sorted_rows(compute_message_spread(logs.messages))
    assert reached == [(2, 1, at("09:00")), (3, 1, at("10:00")), (4, 1, at("11:00"))]
    assert collect_sorted_rows(compute_message_spread(logs.messages, source=3)) == [
        (1, 3, at("13:00")),
        (4, 3, at("11:00")),
    ]


def test_message_spread_stage_count_does_not_scale_with_chain_length(spark):
    stage_counts = []
    for hops in (50, 2000):
        times = [at("00:00") + timedelta(minutes=hop) for hop in range(hops)]
        chain_messages = [message(time, hop, hop + 1) for hop, time in enumerate(times)]
        noise_messages = [
            message(time + timedelta(seconds=offset), -1 - hop, hop + 1)
            for hop, time in enumerate(times)
            for offset in (-5, 5)
        ]
        messages_df = create_logs(
            spark, messages=chain_messages + noise_messages
        ).messages
        with tasks_of(spark) as tasks:
            assert collect_sorted_rows(
                compute_message_spread(messages_df, source=0)
            ) == [(hop + 1, 0, time) for hop, time in enumerate(times)]
        stage_counts.append(len({task.stage for task in tasks}))
    assert stage_counts[1] <= 1.2 * stage_counts[0]


@pytest.mark.parametrize(
    ("hub_size", "min_shared"), [(0, 2), (5, 1), (5, 2), (12, 2), (12, 3), (1000, 2)]
)
def test_suggestions_are_exact_for_any_hub_threshold(spark, hub_size, min_shared):
    rng = random.Random(5)
    pairs = [
        (user, hub)
        for user in range(60)
        for hub in (-1, -2, -3, -4)
        if rng.random() < 0.7
    ]
    pairs += [rng.sample(range(60), 2) for _ in range(50)]
    mutual_messages = [
        message(None, *pair) for src, dst in pairs for pair in ((src, dst), (dst, src))
    ]
    messages_df = create_logs(
        spark,
        messages=mutual_messages + [message(None, 59, user) for user in range(50)],
    ).messages

    links = count_links(messages_df)
    contacts, expected = build_contacts(links), []
    for user in contacts:
        candidates = [
            other
            for other in contacts
            if other != user and not links[user, other] + links[other, user]
        ]
        shared_counts = {
            other: len(contacts[user].keys() & contacts[other].keys())
            for other in sorted(candidates)
        }
        ranked = sorted(
            (other for other in shared_counts if shared_counts[other] >= min_shared),
            key=lambda other: -shared_counts[other],
        )
        expected += [
            (user, rank, other, shared_counts[other])
            for rank, other in enumerate(ranked[:5], 1)
        ]
    assert collect_sorted_rows(
        suggest_contacts(messages_df, min_shared=min_shared, hub_size=hub_size)
    ) == sort_rows(expected)


def create_hub_groups(spark, num_samples, num_hubs, hubs_per_group, common_hubs=()):
    rng = random.Random(num_samples)
    hub_sets = {
        tuple(sorted([*rng.sample(range(num_hubs), hubs_per_group), *common_hubs]))
        for _ in range(num_samples)
    }
    rows = [
        (group, 6, list(hub_set))
        for group, hub_set in enumerate(rng.sample(sorted(hub_sets), len(hub_sets)))
    ]
    groups_df = spark.createDataFrame(
        rows, "group long, depth long, hubs array<long>"
    ).coalesce(2)
    return rows, groups_df.selectExpr("group", "depth", "explode(hubs) AS hub")


@pytest.mark.parametrize(
    ("hubs", "each", "shared_by_all"),
    [(12, 4, ()), (16, 8, ()), (14, 3, (-2, -1, 20, 21))],
)
def test_candidates_include_top_matches_for_each_group(
    spark, hubs, each, shared_by_all
):
    rows, groups_df = create_hub_groups(spark, 300, hubs, each, shared_by_all)
    candidates = set(
        collect_sorted_rows(
            find_candidate_groups(groups_df, 2, Workspace(spark, "test"))
        )
    )
    for query_group, depth, query_hubs in rows:
        ranked = sorted(
            (-len(set(query_hubs) & set(group_hubs)), group)
            for group, _, group_hubs in rows
        )
        assert {
            (query_group, group)
            for neg_overlap, group in ranked[:depth]
            if -neg_overlap >= 2
        } <= candidates


def test_candidate_count_grows_subquadratically(spark):
    small_count, large_count = (
        find_candidate_groups(
            create_hub_groups(spark, num_samples, 30, 4)[1], 2, Workspace(spark, "test")
        ).count()
        for num_samples in (2000, 8000)
    )
    assert large_count < 5 * small_count


def test_suggestions_avoid_join_explosion_when_all_users_share_two_hubs(spark):
    hub_edges_df = spark.range(100_000).selectExpr(
        "id AS user_id", "explode(array(-1L, -2L)) AS receiver_id"
    )
    suggestions_df = suggest_contacts(
        hub_edges_df.union(hub_edges_df.select("receiver_id", "user_id"))
    )
    actual_df = suggestions_df.where("user_id IN (-1, 2)").select(
        "user_id", "suggested_id", "shared_contacts"
    )
    assert collect_sorted_rows(actual_df) == [
        (-1, -2, 100_000),
        *((2, other, 2) for other in (0, 1, 3, 4, 5)),
    ]

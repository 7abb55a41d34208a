"""Test connected components, PageRank and audience overlap against in-memory reference results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from coursepulse.operators.graph import connected_components, page_rank
from coursepulse.operators.overlap import find_similar_courses
from coursepulse.plans.networks import course_flow_rank
from coursepulse.sources.tables import read_timed_events
from tests.support import make_df, collect_sorted_rows


def exact_page_rank(nodes, weights, damping=0.85):
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[node_index[source], node_index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transition = damping * (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transition, np.full(len(nodes), 1 - damping)
    )
    return dict(zip(nodes, scores / len(nodes)))


@pytest.mark.parametrize("edges_in_memory", [1, 1_000_000])
def test_connected_components_of_long_chain_star_and_pair(spark, edges_in_memory):
    chain = random.Random(1).sample(range(-300, 300), 600)
    star = list(range(1000, 1200))
    pair = [2**62, -(2**62)]
    edges = [
        *pairwise(chain),
        *((leaf, star[50]) for leaf in star),
        pair,
        pair,
        (5000, 5000),
    ]
    edges_df = make_df(spark, "a bigint, b bigint", edges).repartition(8)
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(edges_df, edges_in_memory)
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, (chain, star, pair))
    )


@pytest.mark.parametrize(
    "weights",
    [
        {},
        {("a", "b"): 1, ("b", "a"): 1, ("c", "a"): 3},
        {("a", "b"): 2, ("b", "c"): 1, ("c", "d"): 1, ("a", "d"): 5},
    ],
    ids=["no edges", "cycle", "dead end"],
)
def test_page_rank_converges_to_exact_solution(spark, weights):
    nodes_df = make_df(spark, "node string", "abcde")
    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = page_rank(
        nodes_df, make_df(spark, "source string, target string, weight bigint", edges)
    )
    expected = exact_page_rank("abcde", weights)
    assert dict(collect_sorted_rows(ranks_df, "node", "score")) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_course_flow_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    paths_by_user = defaultdict(dict)
    events = collect_sorted_rows(
        read_timed_events(spark, data_dir), "event_time", "course_id", "user_id"
    )
    for _, course, user in events:
        paths_by_user[user].setdefault(course)
    weights = Counter(
        edge for path in paths_by_user.values() for edge in pairwise(path)
    )
    expected = exact_page_rank(sorted({course for _, course, _ in events}), weights)

    ranks = collect_sorted_rows(course_flow_rank(spark, data_dir))
    assert {course: score for course, _, _, score in ranks} == pytest.approx(
        expected, abs=1e-9
    )
    for course, inflow, outflow, _ in ranks:
        assert inflow == sum(
            weight for edge, weight in weights.items() if edge[1] == course
        )
        assert outflow == sum(
            weight for edge, weight in weights.items() if edge[0] == course
        )


@pytest.mark.parametrize("pair_limit", [0, 3, 100])
def test_similar_courses_are_exact_regardless_of_pair_limit(
    spark, monkeypatch, pair_limit
):
    monkeypatch.setattr("coursepulse.operators.overlap.PACK_COURSES", 7)
    rng = random.Random(2)
    courses = [f"c{i}" for i in range(40)]
    course_counts = [40, 38, 20, 12, 7, *rng.choices([1, 1, 2, 3, 4], k=70)]
    user_courses = [
        (user, c)
        for user, n in enumerate(course_counts)
        for c in rng.sample(courses, n)
    ]
    users_by_course = {
        course: {user for user, c in user_courses if c == course} for course in courses
    }

    expected = []
    for course, users in users_by_course.items():
        candidates = sorted(
            (
                -len(users & other_users) / len(users | other_users),
                other_course,
                len(users & other_users),
            )
            for other_course, other_users in users_by_course.items()
            if other_course != course
        )
        for rank, (neg_jaccard, other_course, shared_count) in enumerate(
            candidates[:3], start=1
        ):
            expected.append((course, rank, other_course, shared_count, -neg_jaccard))

    events_df = make_df(
        spark, "user_id bigint, course_id string", [*user_courses * 2, (99, "alone")]
    )
    assert collect_sorted_rows(
        find_similar_courses(events_df, 3, pair_limit)
    ) == sorted(expected)

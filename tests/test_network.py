"""Test the call network and graph algorithms against pure Python reference implementations."""

import re
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import Mock

import pytest

from ringledger.operators import graphs
from ringledger.operators.joins import SALT
from ringledger.plans import network
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    make_df,
    with_call_ids,
    recorded_writes,
    run_sql,
    write_tables,
)


class ReferenceGraph:
    def __init__(self, folder):
        self.folder = folder
        _, customers = run_sql(
            folder, "SELECT customer_id, phone_number, status FROM customers"
        )
        _, calls = run_sql(
            folder, "SELECT customer_id, destination_number FROM cdr_records"
        )
        self.status = {customer: status or "" for customer, _, status in customers}
        customer_by_phone = {
            self.digits(phone): customer
            for customer, phone, _ in sorted(customers, reverse=True)
        }
        customer_by_phone.pop("", None)
        edges = (
            (caller, customer_by_phone.get(self.digits(phone)))
            for caller, phone in calls
        )
        self.calls = Counter(
            (src, dst)
            for src, dst in edges
            if src in self.status and dst not in (None, src)
        )
        self.contacts = defaultdict(set)
        for src, dst in self.calls:
            if (dst, src) in self.calls:
                self.contacts[src].add(dst)

    @staticmethod
    def digits(phone):
        return re.sub("[^0-9]", "", phone or "")

    def distances(self, start):
        hops, queue = {start: 0}, [start]
        for customer in queue:
            for contact in self.contacts[customer] - hops.keys():
                hops[contact] = hops[customer] + 1
                queue.append(contact)
        return hops


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write the edge-case tables plus a chain of customers with a churned customer at each end."""
    tables = generate_edge_case_tables()
    chain = [f"70{n}" for n in (4, 8, 1, 6, 3, 9, 2)]
    customers = [
        {
            "customer_id": node,
            "phone_number": node,
            "status": "cancelled" if node in chain[::6] else None,
        }
        for node in chain
    ]
    edges = [*pairwise(chain), *pairwise(reversed(chain))]
    calls = with_call_ids(
        {"customer_id": src, "destination_number": f"({dst})"} for src, dst in edges
    )
    return write_tables(
        tmp_path_factory.mktemp("tangled"),
        customers=tables["customers"] + customers,
        cdr_records=tables["cdr_records"] + calls,
    )


@pytest.fixture(params=["ordinary", "odd and taken as large"])
def known(request, data_dir, tangled_dir):
    if request.param == "ordinary":
        return ReferenceGraph(data_dir)
    request.getfixturevalue("no_broadcast")
    return ReferenceGraph(tangled_dir)


def test_calling_communities_match_reference(spark, known):
    communities = {customer: known.distances(customer) for customer in known.status}
    expected = [
        (customer, min(members), len(members))
        for customer, members in communities.items()
    ]
    assert_rows_equal(network.calling_circles(spark, known.folder), expected)


def test_hops_to_nearest_churned_customer_match_reference(spark, known):
    churned_ids = {
        c
        for c, status in known.status.items()
        if status.strip(" ").lower() == "cancelled"
    }

    def find_nearest_churned(customer):
        reachable = known.distances(customer).items()
        return min(
            ((hops, c) for c, hops in reachable if c in churned_ids),
            default=(None, None),
        )

    expected = [
        (customer, *find_nearest_churned(customer)) for customer in known.status
    ]
    assert_rows_equal(network.churn_exposure_hops(spark, known.folder), expected)


def test_influence_rank_matches_reference_pagerank(spark, known):
    outgoing_calls = Counter()
    incoming_calls = Counter()
    num_customers = len(known.status)
    for (caller, callee), call_count in known.calls.items():
        outgoing_calls[caller] += call_count
        incoming_calls[callee] += call_count
    scores = dict.fromkeys(known.status, 1 / num_customers)
    for _ in range(20):
        dangling_mass = sum(
            score for customer, score in scores.items() if not outgoing_calls[customer]
        )
        contributions = dict.fromkeys(scores, dangling_mass / num_customers)
        for (caller, callee), call_count in known.calls.items():
            contributions[callee] += (
                scores[caller] * call_count / outgoing_calls[caller]
            )
        scores = {
            customer: 0.15 / num_customers + 0.85 * total
            for customer, total in contributions.items()
        }
    expected = [
        (customer, incoming_calls[customer], score)
        for customer, score in scores.items()
    ]
    assert_rows_equal(network.customer_influence_rank(spark, known.folder), expected)


def test_connected_components_converge_quickly_on_long_chain(spark, monkeypatch):
    large_star_spy = Mock(wraps=graphs._large_star)
    monkeypatch.setattr(graphs, "_large_star", large_star_spy)
    chain = Random(1).sample(range(300), 300)
    edges_df = make_df(
        spark, "source int, target int", [*pairwise(chain), (chain[1], chain[0])]
    )
    assert_rows_equal(
        graphs.connected_components(edges_df), [(node, 0, 300) for node in chain]
    )
    assert large_star_spy.call_count <= 10


def test_hub_edges_are_salted_without_heavy_hitter_scan(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.delattr("ringledger.operators.joins.heavy_hitters")
    edges_df = spark.range(2000).selectExpr("id AS source", "1000L AS target")
    with recorded_writes() as plans:
        assert_rows_equal(
            graphs.component_labels(edges_df), [(node, 0) for node in range(2000)]
        )
    assert any(SALT in plan for plan in plans)

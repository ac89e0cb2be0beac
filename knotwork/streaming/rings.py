"""Incrementally maintain identity links and fraud groups from a stream of edge export rows.

The edges that determine a link can arrive out of order and arbitrarily late, so all of them are
stored in tables optimized for key lookups. Each batch reads only the neighbourhood of the affected
accounts and appends only the changed rows. If a batch is so large that its neighbourhood would
cover most of the graph, it falls back to a single full scan of the edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knotwork.graph import Graph
from knotwork.operators.frames import union_all
from knotwork.operators.groups import skew_join, top_per_group
from knotwork.operators.merge import find_new_rows
from knotwork.operators.patterns import find_hubs
from knotwork.operators.projection import (
    symmetrize_edges,
    incident_edges,
    endpoints,
    simple_edges,
)
from knotwork.plans.payments.links import (
    DEFAULT_RULES,
    LinkRules,
    identity_links,
    shared_card_links,
)
from knotwork.plans.payments.model import CARD, TRANSFER, to_graph_columns, select_users
from knotwork.plans.payments.rings import group_accounts
from knotwork.runtime import materialize, get_max_edges_per_task
from knotwork.sources.layout import Layout
from knotwork.sources.store import ROWS_TABLE, ChangeSet, Store
from knotwork.streaming.batches import Sink

CARD_LINKS_DATASET = "shared_card_links"
FRAUD_GROUPS_DATASET = "fraud_groups"

# All edges, keyed by source account. Transfers are also stored under the receiving account.
_HISTORY_TABLE = "history"
# Incoming edges per node, up to and including the edge that makes it a hub.
_FIRST_USES_TABLE = "first_uses"
# Links in both directions, with a flag for whether each is still active.
_LINKS_TABLE = "links"
# Current and former members of each group, excluding the account whose id is the group id.
_PAST_MEMBERS_TABLE = "past_members"
# A batch is a bulk load if it exceeds this fraction of max(stored edges, per-task edge limit).
_BULK_THRESHOLD_RATIO = 0.1

_CARD_LAYOUTS = {_HISTORY_TABLE: Layout(["account"]), ROWS_TABLE: Layout(["src_id"])}
_GROUP_LAYOUTS = {
    _HISTORY_TABLE: Layout(["account"]),
    _FIRST_USES_TABLE: Layout(["dst"]),
    _LINKS_TABLE: Layout(["src"], unique_key=["src", "dst"], sequence="batch_no"),
    _PAST_MEMBERS_TABLE: Layout(["wcc_id"]),
    ROWS_TABLE: Layout(["id"], unique_key=["id"], sequence="batch_no"),
}


def start_card_links(
    pay_edges: DataFrame, nodes: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append a link to ``shared_card_links`` once its transfer and both card edges have arrived."""
    store = sink.store

    def compute_changes(batch: DataFrame) -> ChangeSet:
        history = _EdgeHistory(store, CARD_LINKS_DATASET, batch)
        cardholder_edges = history.of(batch.filter(F.col("type") == CARD).select("src"))
        affected_edges = cardholder_edges.drop("account").unionByName(batch)
        transfers = materialize(
            affected_edges.filter(F.col("type") == TRANSFER).distinct()
        )
        cards = materialize(
            history.leaving(endpoints(transfers)).filter(F.col("type") == CARD)
        )
        card_links = shared_card_links(Graph(nodes, transfers.unionByName(cards)))
        links = materialize(card_links.selectExpr("src AS src_id", "dst AS dst_id"))
        stored_links = store.find(
            CARD_LINKS_DATASET, ROWS_TABLE, links.select("src_id"), like=links
        )
        new_links = find_new_rows(links, stored_links)
        return ChangeSet(
            append={_HISTORY_TABLE: history.filed, ROWS_TABLE: new_links},
            layouts=_CARD_LAYOUTS,
        )

    edges = (
        Graph(nodes, to_graph_columns(pay_edges))
        .typed(TRANSFER, CARD)
        .select("src", "dst", "type")
    )
    return sink.maintain(CARD_LINKS_DATASET, edges, compute_changes)


def start_fraud_groups(
    pay_edges: DataFrame, nodes: DataFrame, sink: Sink, rules: LinkRules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain ``fraud_groups``: ``id, flagged, wcc_id, fraud_risk`` per user and ``batch_no``.

    Groups merge as links are added, and split when an identifier exceeds the in-degree limit. The
    first batch after each start also picks up new users and changed flags. ``rules`` must not
    change for the lifetime of the store.
    """
    edges = to_graph_columns(pay_edges).select("src", "dst", "type")
    return sink.maintain(
        FRAUD_GROUPS_DATASET,
        edges,
        _FraudGroupUpdater(sink.store, nodes, rules).changes_for,
    )


@dataclass(frozen=True)
class _EdgeHistory:
    """A combined view of the stored edges and the current batch, keyed by account."""

    store: Store
    name: str
    batch: DataFrame

    @property
    def filed(self) -> DataFrame:
        """The batch in the history table's schema, with one row per edge and account key."""
        accounts_expr = (
            f"if(type = '{TRANSFER}' AND src != dst, array(src, dst), array(src))"
        )
        return self.batch.selectExpr("*", f"explode({accounts_expr}) AS account")

    def of(self, accounts: DataFrame) -> DataFrame:
        """Return the edges keyed by any of ``accounts``."""
        batch_edges = skew_join(
            self.filed, accounts.toDF("account").distinct(), "account", "left_semi"
        )
        return self.store.find(
            self.name, _HISTORY_TABLE, accounts, like=batch_edges
        ).unionByName(batch_edges)

    def leaving(self, accounts: DataFrame) -> DataFrame:
        """Return the outgoing edges of ``accounts``, excluding the copies keyed by receiver."""
        return self.of(accounts).filter("account = src").drop("account")

    def whole(self) -> DataFrame:
        """Return all edges, excluding the copies keyed by receiver."""
        stored_edges = self.store.read(self.name, _HISTORY_TABLE, like=self.filed)
        return (
            stored_edges.filter("account = src").drop("account").unionByName(self.batch)
        )

    def is_bulk_load(self) -> bool:
        """Return whether looking up the batch's neighbourhood would cost more than a full scan."""
        stored_count = self.store.row_count(self.name, _HISTORY_TABLE)
        return self.batch.count() > _BULK_THRESHOLD_RATIO * max(
            stored_count, get_max_edges_per_task(self.store.spark)
        )


@dataclass
class _FraudGroupUpdater:
    store: Store
    nodes: DataFrame
    rules: LinkRules
    just_started: bool = True

    def changes_for(self, batch: DataFrame) -> ChangeSet:
        history = _EdgeHistory(self.store, FRAUD_GROUPS_DATASET, batch)
        first_uses, prior_hub_uses = self._first_uses(batch)
        if history.is_bulk_load():
            changed_links = materialize(self._all_changed_links(history))
        else:
            affected_ids = materialize(
                batch.unionByName(prior_hub_uses).selectExpr("src AS id").distinct()
            )
            changed_links = materialize(
                self._changed_links(history, first_uses, affected_ids)
            )
        changed_users = materialize(self._changed_users(changed_links))
        batch_no = F.lit(
            self.store.last_batch(FRAUD_GROUPS_DATASET, FRAUD_GROUPS_DATASET) + 1
        ).cast("bigint")
        self.just_started = False
        tables = {
            _HISTORY_TABLE: history.filed,
            _FIRST_USES_TABLE: first_uses,
            _LINKS_TABLE: changed_links.withColumn("batch_no", batch_no),
            _PAST_MEMBERS_TABLE: changed_users.filter("id != wcc_id").select(
                "wcc_id", "id"
            ),
            ROWS_TABLE: changed_users.withColumn("batch_no", batch_no),
        }
        return ChangeSet(append=tables, layouts=_GROUP_LAYOUTS)

    def _find(self, table: str, keys: DataFrame, like: DataFrame) -> DataFrame:
        return self.store.find(FRAUD_GROUPS_DATASET, table, keys, like=like).select(
            like.columns
        )

    def _first_uses(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the batch's first uses, and the prior uses of the nodes they turn into hubs."""
        max_in_degree = self.rules.max_in_degree
        stored_uses = self._find(_FIRST_USES_TABLE, batch.select("dst"), batch)
        all_uses = stored_uses.selectExpr("*", "false AS new").union(
            batch.selectExpr("*", "true")
        )
        uses = materialize(
            top_per_group(all_uses, ["dst"], ["new", "src", "type"], max_in_degree + 1)
        )
        new_hubs = uses.filter(f"new AND rank > {max_in_degree}").select("dst")
        prior_hub_uses = skew_join(uses.filter("NOT new"), new_hubs, "dst", "left_semi")
        return uses.filter("new").select(batch.columns), prior_hub_uses.select(
            batch.columns
        )

    def _changed_links(
        self, history: _EdgeHistory, first_uses: DataFrame, affected_ids: DataFrame
    ) -> DataFrame:
        """Return ``src, dst, holds`` for the added and removed links of ``affected_ids``.

        Links are returned in both directions. They depend on the uses of the affected accounts'
        personal identifiers, and on all edges of those accounts, their transfer partners and any
        accounts that share a non-hub identifier with them.
        """
        account_edges = materialize(history.of(affected_ids))
        identifiers = (
            account_edges.filter(F.col("type").isin(*self.rules.personal))
            .select("dst")
            .distinct()
        )
        stored_uses = self._find(_FIRST_USES_TABLE, identifiers, first_uses)
        uses = materialize(
            stored_uses.union(skew_join(first_uses, identifiers, "dst", "left_semi"))
        )
        non_hub_uses = skew_join(
            uses, find_hubs(uses, self.rules.max_in_degree), "dst", "left_anti"
        )
        partners = endpoints(account_edges.filter(F.col("type") == TRANSFER))
        related_ids = materialize(non_hub_uses.select("src").union(partners).distinct())
        subgraph_edges = history.leaving(related_ids).union(
            skew_join(uses, related_ids, "src", "left_anti")
        )
        links = incident_edges(
            identity_links(Graph(self.nodes, subgraph_edges), self.rules), affected_ids
        )
        current_links = _to_active_links(links)
        return _diff_links(
            current_links, self._find(_LINKS_TABLE, affected_ids, current_links)
        )

    def _all_changed_links(self, history: _EdgeHistory) -> DataFrame:
        """Return the added and removed links of all accounts, using one full scan of the edges."""
        current_links = _to_active_links(
            identity_links(Graph(self.nodes, history.whole()), self.rules)
        )
        return _diff_links(
            current_links,
            self.store.read(FRAUD_GROUPS_DATASET, _LINKS_TABLE, like=current_links),
        )

    def _changed_users(self, changed_links: DataFrame) -> DataFrame:
        """Recompute the groups with a changed link or user, and return the rows that differ."""
        template = select_users(self.nodes).selectExpr(
            "*", "id AS wcc_id", "int(NULL) AS fraud_risk"
        )
        seeds = changed_links.selectExpr("src AS id")
        if self.just_started:
            stored_users = self.store.read(FRAUD_GROUPS_DATASET, like=template)
            seeds = seeds.union(
                template.join(stored_users, ["id", "flagged"], "left_anti").select("id")
            )
        seeds = materialize(seeds.distinct())
        stale_groups = materialize(
            self._find(ROWS_TABLE, seeds, template).select("wcc_id").distinct()
        )
        past_members = self._find(
            _PAST_MEMBERS_TABLE, stale_groups, template.select("id")
        )
        candidates = self._find(
            ROWS_TABLE, materialize(past_members.union(stale_groups)), template
        )
        previous_rows = materialize(
            skew_join(candidates, stale_groups, "wcc_id", "left_semi")
        )

        members = seeds.union(previous_rows.select("id"))
        stored_links = self._find(_LINKS_TABLE, members, changed_links)
        links = stored_links.join(changed_links, ["src", "dst"], "left_anti").union(
            changed_links
        )
        accounts = materialize(
            select_users(self.nodes).join(members, "id", "left_semi")
        )
        current_rows = group_accounts(accounts, links.filter("holds"))
        return skew_join(
            current_rows, previous_rows, previous_rows.columns, "left_anti"
        )


def _to_active_links(links: DataFrame) -> DataFrame:
    return simple_edges(symmetrize_edges(links)).withColumn("holds", F.lit(True))


def _diff_links(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``src, dst, holds`` for links active in exactly one of ``current`` and ``stored``."""
    pairs = union_all(
        [current, simple_edges(symmetrize_edges(stored.filter("holds")))]
    ).groupBy("src", "dst")
    counts = pairs.agg(F.expr("count(holds) > 0 AS holds"), F.expr("count(*) AS sides"))
    return counts.filter("sides = 1").drop("sides")

"""Exact counts of the text repeated across a host's pages, with task size independent of host size.

A host that fits in one group is processed in a single pass. A larger host is shuffled once into
several groups, and the shuffle output is read four times. Between passes, the groups exchange
numeric messages and receive responses:

1. Short hashes (under two bytes per token) identify candidate substrings that may also occur in
   another group, with no false negatives. One canonical copy of each article is chosen for counting.
2. Each group counts its substrings with a suffix array. Candidates and substrings repeated within
   the group are aggregated by full hash, which eliminates false positives.
3. Each group computes template slot counts, which are aggregated in the same way.
4. Each page is processed using the host-level totals.

The hash space is partitioned evenly across groups, so no task holds a list for the entire host.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from lumaframe.batches import map_cogroups, map_groups
from lumaframe.llm.packed_numbers import pack_lists, unpack_lists
from lumaframe.llm.page_groups import (
    MIN_REPEAT_PAGES,
    Counts,
    HostRepeatStats,
    PageGroup,
    get_canonical_versions,
)

# Each group owns 2 ** SHORT_HASH_BITS short hash values, about 100 per substring in the group.
SHORT_HASH_BITS = 25

_GROUP_KEYS = ["host", "parts", "part"]
_MESSAGE_SCHEMA = "host string, parts bigint, part bigint, sender bigint, topic string, keys binary, sums binary"


class Mail(NamedTuple):
    """Message entries with optional ``values``. ``peers`` holds each entry's sender or recipient."""

    peers: np.ndarray
    keys: np.ndarray
    values: np.ndarray | None = None

    @classmethod
    def received(cls, messages: pa.Table, topic: str) -> "Mail":
        messages = messages.filter(pc.equal(messages["topic"], topic))
        keys, offsets = unpack_lists(messages["keys"].combine_chunks(), as_gaps=True)
        senders = np.repeat(messages["sender"].to_numpy(), np.diff(offsets))
        return cls(senders, keys, unpack_lists(messages["sums"].combine_chunks())[0])

    def sent(self, group: pa.Table, topic: str) -> pa.Table:
        """Encode as one ``_MESSAGE_SCHEMA`` row per peer, sent from ``group``, in entry order."""
        order = np.argsort(self.peers, kind="stable")
        starts = np.flatnonzero(np.diff(self.peers[order], prepend=-1))
        offsets = np.append(starts, len(order))
        sums = pa.nulls(len(starts), pa.binary())
        if self.values is not None:
            sums = pack_lists(self.values[order], offsets)
        host, n_parts, sender = (
            pa.repeat(group[name][0], len(starts)) for name in _GROUP_KEYS
        )
        header = {"host": host, "parts": n_parts, "part": self.peers[order[starts]]}
        header |= {"sender": sender, "topic": pa.repeat(topic, len(starts))}
        payload = {
            "keys": pack_lists(self.keys[order], offsets, as_gaps=True),
            "sums": sums,
        }
        return pa.table(header | payload)


@dataclass(frozen=True)
class HostJudge:
    """Applies ``judge`` to each group of pages, along with its host's repeat statistics.

    ``judge`` must return rows matching ``schema``. Input pages must already be parsed and include
    ``host``, ``parts`` (the host's partition count) and ``part`` (the page's partition). A repeat
    is a substring of ``min_repeat`` tokens that occurs on at least two distinct pages.
    """

    judge: Callable[[pa.Table, HostRepeatStats], pa.Table]
    schema: str
    min_repeat: int
    tasks: int
    short_bits: int = SHORT_HASH_BITS

    def of_whole_hosts(self, pages: DataFrame) -> DataFrame:
        """Process hosts that fit in a single partition."""
        return map_groups(self._by_group(pages), self._judge_host, self.schema)

    def of_split_hosts(self, pages: DataFrame) -> DataFrame:
        """Process hosts with any number of partitions. Results match ``of_whole_hosts``."""
        groups = self._by_group(pages)

        def run_pass(
            messages_df: DataFrame, reduce_fn: Callable, step_fn: Callable, schema: str
        ) -> DataFrame:
            responses_df = map_groups(
                self._by_group(messages_df), reduce_fn, _MESSAGE_SCHEMA
            )
            return map_cogroups(groups, self._by_group(responses_df), step_fn, schema)

        sketches_df = map_groups(groups, self._sketch, _MESSAGE_SCHEMA)
        repeat_counts_df = run_pass(
            sketches_df, _compare_sketches, self._count, _MESSAGE_SCHEMA
        )
        slot_counts_df = run_pass(
            repeat_counts_df, _sum_repeat_counts, self._tally, _MESSAGE_SCHEMA
        )
        return run_pass(slot_counts_df, _sum_all_counts, self._judge_part, self.schema)

    def _judge_host(self, pages: pa.Table) -> pa.Table:
        group = PageGroup(pages, self.min_repeat)
        is_canonical = group.pages_with(get_canonical_versions(pages)[1])
        support, slot_counts = group.tally(is_canonical, group.count(is_canonical))
        return self.judge(pages, group.evidence(support, slot_counts))

    def _sketch(self, pages: pa.Table) -> pa.Table:
        short_hashes = np.sort(
            self._shortened(pages, PageGroup(pages, self.min_repeat).anchors())
        )
        short_hashes = short_hashes[np.diff(short_hashes, prepend=-1) > 0]
        sketch = Mail(short_hashes >> self.short_bits, short_hashes).sent(
            pages, "sketch"
        )
        return pa.concat_tables(
            [
                sketch,
                _partition_by_key(pages, *get_canonical_versions(pages), "versions"),
            ]
        )

    def _count(self, pages: pa.Table, responses: pa.Table) -> pa.Table:
        """Emit substring counts.

        Substrings found only in non-canonical copies are included, as they may repeat in other groups.
        """
        group = PageGroup(pages, self.min_repeat)
        is_canonical = group.pages_with(Mail.received(responses, "versions").keys)
        candidates = Mail.received(responses, "sketch").keys
        counts = group.count(
            is_canonical,
            lambda hashes: _is_in(self._shortened(pages, hashes), candidates),
        )
        return _pack_counts_and_state(pages, counts, is_canonical)

    def _tally(self, pages: pa.Table, responses: pa.Table) -> pa.Table:
        repeat_counts, is_canonical = _unpack_totals_and_state(responses)
        support, slot_counts = PageGroup(pages, self.min_repeat).tally(
            is_canonical > 0, repeat_counts
        )
        return _pack_counts_and_state(pages, slot_counts, support)

    def _judge_part(self, pages: pa.Table, responses: pa.Table) -> pa.Table:
        slot_counts, support = _unpack_totals_and_state(responses)
        return self.judge(
            pages, PageGroup(pages, self.min_repeat).evidence(support, slot_counts)
        )

    def _shortened(self, pages: pa.Table, hashes: np.ndarray) -> np.ndarray:
        return hashes % (pages["parts"][0].as_py() << self.short_bits)

    def _by_group(self, df: DataFrame) -> GroupedData:
        """Assign a host's groups to consecutive tasks, since hash partitioning would cause collisions."""
        task_id = pmod(F.hash("host") + col("part"), self.tasks).cast("int")
        partitioned_df = df.withColumn("task", task_id).repartitionById(
            self.tasks, "task"
        )
        return partitioned_df.groupBy("task", *_GROUP_KEYS)


def _compare_sketches(share: pa.Table) -> pa.Table:
    """Send each group its short hashes that occur in other groups, and its canonical versions."""
    senders, short_hashes, _ = Mail.received(share, "sketch")
    sorted_hashes = np.sort(short_hashes)
    is_shared = _is_in(
        short_hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    candidates = Mail(senders[is_shared], short_hashes[is_shared]).sent(share, "sketch")

    senders, article_keys, versions = Mail.received(share, "versions")
    order = np.lexsort((senders, versions))
    canonical = order[np.unique(article_keys[order], return_index=True)[1]]
    return pa.concat_tables(
        [
            candidates,
            Mail(senders[canonical], versions[canonical]).sent(share, "versions"),
        ]
    )


def _sum_repeat_counts(share: pa.Table) -> pa.Table:
    return _sum_by_key(share, MIN_REPEAT_PAGES)


def _sum_all_counts(share: pa.Table) -> pa.Table:
    return _sum_by_key(share, 1)


def _sum_by_key(share: pa.Table, min_total: int) -> pa.Table:
    """Send each sender its per-key totals of at least ``min_total``, and forward its state."""
    senders, keys, values = Mail.received(share, "counts")
    distinct_keys, totals = Counts.summed(keys, values)
    totals = totals[np.searchsorted(distinct_keys, keys)]
    response = Mail(
        *(column[totals >= min_total] for column in (senders, keys, totals))
    )
    state = Mail.received(share, "note")
    return pa.concat_tables([response.sent(share, "counts"), state.sent(share, "note")])


def _partition_by_key(
    pages: pa.Table, keys: np.ndarray, values: np.ndarray, topic: str
) -> pa.Table:
    order = np.argsort(keys)
    n_parts = pages["parts"][0].as_py()
    return Mail(keys[order] % n_parts, keys[order], values[order]).sent(pages, topic)


def _pack_counts_and_state(
    pages: pa.Table, counts: Counts, state: np.ndarray
) -> pa.Table:
    """Encode a group's ``counts`` for aggregation, along with the ``state`` for its next pass."""
    state_message = Mail(
        np.full(len(state), pages["part"][0].as_py()), np.arange(len(state)), state
    )
    return pa.concat_tables(
        [_partition_by_key(pages, *counts, "counts"), state_message.sent(pages, "note")]
    )


def _unpack_totals_and_state(responses: pa.Table) -> tuple[Counts, np.ndarray]:
    return (
        Counts(*Mail.received(responses, "counts")[1:]),
        Mail.received(responses, "note").values,
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )

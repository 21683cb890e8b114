"""Convert conversations into token sequences with loss masks.

Each conversation is rendered in full and tokenized once. The spans of the turns to train on are
then mapped to tokens by binary search over the token byte offsets. Markers are special tokens, so
no token crosses the boundary of a turn's text.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from adtally.llm.arrays import lengths_to_offsets, concat_ranges
from adtally.llm.chat_template import ChatTemplate, Turn
from adtally.llm.expressions import null_to_empty, integer_divide
from adtally.llm.tasks import map_partition_rows
from adtally.operators.joins import broadcast_if_small, join_null_safe

# Longer conversations are split into blocks of this many turn numbers, each handled by one task.
BLOCK_TURNS = 1024
PART_CHARS = 1 << 20

# Byte-level pre-tokenization pattern. The whitespace run before the lookahead is capped because a
# longer one would overflow the regex engine's stack.
PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"

_LAST_BLOCK = (1 << 63) - 1
_OUTPUT_SCHEMA = (
    "block bigint, part int, is_whole boolean, n_turns bigint, text string, "
    "input_ids array<int>, loss_mask array<boolean>"
)


class ChatEncoder:
    """Tokenizes conversations using a chat template and a ``.tiktoken`` vocabulary.

    The template's special tokens get the next free IDs. The loss mask covers the text of
    ``learned_roles`` and, with ``learn_end``, each closing marker, so the model learns to stop.
    """

    def __init__(
        self,
        rank_file: str,
        template: ChatTemplate = ChatTemplate(),
        learned_roles: Collection[str] = ("assistant",),
        learn_end: bool = True,
        pretoken_pattern: str = PRETOKEN_PATTERN,
    ):
        entries = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        special_tokens = enumerate(
            [*template.reserved, *template.markers], max(ranks.values()) + 1
        )
        self.template = template
        self.control_ids = {token: token_id for token_id, token in special_tokens}
        self._encoding = Encoding(
            "chat",
            pat_str=pretoken_pattern,
            mergeable_ranks=ranks,
            special_tokens=self.control_ids,
        )
        vocab = ranks | {
            token.encode(): token_id for token, token_id in self.control_ids.items()
        }
        self._token_lengths = np.zeros(self._encoding.n_vocab, np.int32)
        self._token_lengths[list(vocab.values())] = list(map(len, vocab))
        self._learned_roles = learned_roles
        self._learn_end = learn_end

    def encode(
        self, turns: Iterable[Turn], begins: bool = True
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the rendered text, token IDs and loss mask.

        Pass ``begins=False`` to omit the begin marker when continuing a conversation.
        """
        segments, loss_segments = [self.template.begin if begins else ""], []
        for role, text in turns:
            prefix, suffix = self.template.frame(role)
            if role in self._learned_roles:
                loss_segments.append(len(segments) + 1)
            segments += [prefix, self.template.escape(text), suffix]
        rendered = "".join(segments)
        input_ids = np.array(
            self._encoding.encode(rendered, allowed_special="all"), np.int32
        )

        segment_offsets = lengths_to_offsets(
            [len(segment.encode()) for segment in segments]
        )
        token_offsets = lengths_to_offsets(self._token_lengths[input_ids])
        loss_idx = np.array(loss_segments, np.int64)
        starts = np.searchsorted(token_offsets, segment_offsets[loss_idx], "right") - 1
        ends = np.searchsorted(
            token_offsets, segment_offsets[loss_idx + 1 + self._learn_end], "left"
        )
        mask = np.zeros(len(input_ids), bool)
        mask[concat_ranges(starts, ends - starts)] = True
        return rendered, input_ids, mask

    def decode(self, input_ids: np.ndarray | list[int]) -> str:
        """Decode token IDs to text, including markers."""
        return self._encoding.decode(np.asarray(input_ids).tolist())


def format_conversations(
    turns_df: DataFrame,
    encoder: ChatEncoder,
    block_turns: int = BLOCK_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Return ``n_turns``, rendered ``text``, ``input_ids`` and ``loss_mask`` per ``conv_id``.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each
    row is a turn, including duplicates. Turns are sorted by ``turn`` (nulls last), role and text.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.

    Each conversation yields one row with ``is_whole`` set, unless it is too large for one task. A
    new row starts once the current one reaches ``part_chars`` characters. Conversations with more
    than ``block_turns`` turns are also split at every multiple of ``block_turns`` in ``turn``.
    Concatenating the rows in ``block`` and ``part`` order gives the full text, tokens and mask.
    Turns are never split or dropped.
    """
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        *(
            F.make_valid_utf8(null_to_empty(name)).alias(name)
            for name in ("role", "text")
        ),
        F.coalesce(
            integer_divide(F.col("turn"), block_turns), F.lit(_LAST_BLOCK)
        ).alias("block"),
    )
    block_key = ["conv_id", "block"]
    is_multi_block = (F.count("*") > block_turns) & (F.min("block") < F.max("block"))
    multi_block_df = (
        normalized_df.groupBy("conv_id")
        .agg(F.when(is_multi_block, F.min("block")).alias("first_block"))
        .dropna(subset="first_block")
    )
    sorted_df = (
        join_null_safe(
            normalized_df, broadcast_if_small(multi_block_df), ["conv_id"], "left"
        )
        .withColumn(
            "block", F.when(F.col("first_block").isNull(), 0).otherwise(F.col("block"))
        )
        .repartition(*block_key)
        .sortWithinPartitions(*block_key, F.asc_nulls_last("turn"), "role", "text")
    )
    encoder_bc = turns_df.sparkSession.sparkContext.broadcast(encoder)

    def encode_blocks(records: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, block, first_block), group in groupby(
            records, itemgetter(*block_key, "first_block")
        ):
            for part_idx, (is_whole_block, part) in enumerate(
                _split_block(group, part_chars)
            ):
                encoded = encoder_bc.value.encode(
                    part, begins=part_idx == 0 and first_block in (None, block)
                )
                yield conv_id, block, part_idx, is_whole_block and first_block is None, len(
                    part
                ), *encoded

    id_type = turns_df.schema["conv_id"].dataType.simpleString()
    return map_partition_rows(
        sorted_df, encode_blocks, f"conv_id {id_type}, {_OUTPUT_SCHEMA}"
    )


def _split_block(
    records: Iterable[dict], part_chars: int
) -> Iterator[tuple[bool, list[Turn]]]:
    """Split a block into size-bounded parts, yielding ``(is_whole_block, turns)`` for each."""
    is_whole_block, part, char_count = True, [], 0
    for record in records:
        if char_count >= part_chars:
            yield False, part
            is_whole_block, part, char_count = False, [], 0
        part.append(Turn(record["role"], record["text"]))
        char_count += 1 + len(record["role"]) + len(record["text"])
    yield is_whole_block, part

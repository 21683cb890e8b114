"""Decode formatted conversations from their tokens to audit the actual model input."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from adtally.llm.arrays import find_runs
from adtally.llm.chat import ChatEncoder
from adtally.llm.tasks import map_partition_rows

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_SUMMARY_SCHEMA = ", ".join(
    [
        *(f"{n} bigint" for n in _COUNT_COLUMNS),
        *(f"{n} string" for n in _DIGEST_COLUMNS),
    ]
)


def digest_conversations(formatted_df: DataFrame, encoder: ChatEncoder) -> DataFrame:
    """Compute counts and checksums per conversation from ``input_ids`` and ``loss_mask`` alone.

    ``turns_sha256`` hashes each of the ``n_turns`` turns as role, newline, text, newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text selected by the loss mask, and
    ``formatted_chars`` is the full rendered length. Text is shuffled only for conversations that
    span multiple rows, which are then hashed incrementally, one row at a time.
    """
    encoder_bc = formatted_df.sparkSession.sparkContext.broadcast(encoder)
    id_ddl = f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}"
    parts_df = map_partition_rows(
        formatted_df.select(
            "conv_id", "block", "part", "is_whole", "input_ids", "loss_mask"
        ),
        lambda records: (_digest_part(encoder_bc.value, record) for record in records),
        f"{id_ddl}, block bigint, part int, {_SUMMARY_SCHEMA}, contents array<binary>",
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return map_partition_rows(
        sorted_df, _merge_parts, f"{id_ddl}, {_SUMMARY_SCHEMA}"
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _digest_part(encoder: ChatEncoder, record: dict) -> tuple:
    input_ids = record["input_ids"]
    mask = record["loss_mask"]
    rendered = encoder.decode(input_ids)
    turns = list(encoder.template.parse(rendered))
    loss_text = "".join(
        encoder.template.unescape(encoder.decode(input_ids[start : start + length]))
        for start, length in zip(*find_runs(mask))
        if mask[start]
    )
    contents = [
        "".join(f"{role}\n{text}\n" for role, text in turns).encode(),
        loss_text.encode(),
    ]
    return (
        *itemgetter("conv_id", "block", "part")(record),
        *(len(turns), len(loss_text), len(rendered)),
        *(sha256(content).hexdigest() for content in contents),
        [] if record["is_whole"] else contents,
    )


def _merge_parts(records: Iterable[dict]) -> Iterator[tuple]:
    for conv_id, parts in groupby(records, itemgetter("conv_id")):
        counts, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), [
            sha256() for _ in _DIGEST_COLUMNS
        ]
        for part in parts:
            for name in _COUNT_COLUMNS:
                counts[name] += part[name]
            for hasher, content in zip(hashers, part["contents"]):
                hasher.update(content)
        is_whole = not len(part["contents"])
        digests = (
            map(part.get, _DIGEST_COLUMNS)
            if is_whole
            else (h.hexdigest() for h in hashers)
        )
        yield conv_id, *counts.values(), *digests

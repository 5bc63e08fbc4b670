"""CSV records in raw bytes, taken from a stream of blocks.

The dialect is that of `csv_text`. Working on bytes finds records in files that aren't UTF-8 too, and a stream is cut
into pieces of whole records without ever holding more than one piece and one record.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

LONGEST_RECORD = 512 << 20
"""A longer record, in bytes, is taken for an unclosed quote."""

_PLAIN = rb"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rb'(?:"(?:[^"]++|"")*+"?+' + _PLAIN + rb'|(?!")' + _PLAIN + rb")"
_RECORD = _FIELD + rb"(?:," + _FIELD + rb")*+"
_ENDED = re.compile(_RECORD + rb"\r?+\n")
_MANY_ENDED = re.compile(rb"(?:" + _RECORD + rb"\r?+\n)*+")
_SEPARATED = re.compile(rb",(" + _FIELD + rb")")
_QUOTED = re.compile(rb'"((?:[^"]++|"")*+)"?+')


def whole_records(blocks: Iterable[bytes], longest: int = LONGEST_RECORD) -> Iterator[bytes]:
    """The same bytes in pieces that each end with a record's end; the last piece may lack a line end."""
    held, waiting = b"", []
    size = 0
    for block in blocks:
        waiting.append(block)
        size += len(block)
        if size < len(held):  # inside a long record: scan again only once there is as much again
            continue
        held, waiting, size = held + b"".join(waiting), [], 0
        end = _MANY_ENDED.match(held).end()
        if end:
            yield held[:end]
            held = held[end:]
        if len(held) > longest:
            raise ValueError(f"a record is longer than {longest} bytes, or its quote isn't closed")
    held += b"".join(waiting)
    end = _MANY_ENDED.match(held).end()
    yield from (piece for piece in (held[:end], held[end:]) if piece)


def records(piece: bytes) -> Iterator[bytes]:
    """Every record of a piece of whole records, with its line end."""
    start = 0
    while start < len(piece):
        found = _ENDED.match(piece, start)
        end = found.end() if found else len(piece)
        yield piece[start:end]
        start = end


def raw_fields(record: bytes) -> list[bytes]:
    """A record's fields as written; the line end may be there or not."""
    return _SEPARATED.findall(b"," + record)


def field_value(raw: bytes) -> bytes:
    """What a field holds: without its quotes, and with doubled quotes read as one."""
    quoted = _QUOTED.match(raw)
    return quoted[1].replace(b'""', b'"') + raw[quoted.end() :] if quoted else raw

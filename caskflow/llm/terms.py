"""Terms of whole texts, many texts at once: runs of letters, digits and characters beyond ASCII.

Only A-Z are lower-cased. Characters beyond ASCII take several bytes in UTF-8, all of them
above 127, so terms are cut on the encoded bytes, which is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from caskflow.llm.text import BLOCK_BYTES, byte_blocks

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_INK = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def text_terms(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Blocks of texts: all their terms in order, and where each text's terms begin and end.

    Text ``k`` of a block has the terms ``bounds[k]`` up to ``bounds[k + 1]``. Null texts have none.
    A block holds up to ``limit`` bytes, or one longer text.
    """
    for raw, offsets in byte_blocks(column, limit):
        ink = _INK[raw]
        begins = ink.copy()
        begins[1:] &= ~ink[:-1]
        first = offsets[:-1][offsets[1:] > offsets[:-1]]
        begins[first] = ink[first]  # a term never reaches into the next text
        starts = np.flatnonzero(begins)
        places = np.append(np.cumsum(ink)[starts] - 1, np.count_nonzero(ink)).astype(np.int32)
        data = pa.py_buffer(_LOWER[raw[ink]])
        terms = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), data])
        yield terms, np.searchsorted(starts, offsets)

"""Incremental UTF-8 decoding for byte streams in which a character may span several tokens."""

READY, ONE_MORE, TWO_MORE, THREE_MORE, AFTER_E0, AFTER_ED, AFTER_F0, AFTER_F4 = range(8)

# Well-formed UTF-8 byte sequences, as (state, lowest byte, highest byte, next state).
_VALID_BYTE_RANGES = (
    (READY, 0x00, 0x7F, READY),
    (READY, 0xC2, 0xDF, ONE_MORE),
    (READY, 0xE0, 0xE0, AFTER_E0),
    (READY, 0xE1, 0xEC, TWO_MORE),
    (READY, 0xED, 0xED, AFTER_ED),
    (READY, 0xEE, 0xEF, TWO_MORE),
    (READY, 0xF0, 0xF0, AFTER_F0),
    (READY, 0xF1, 0xF3, THREE_MORE),
    (READY, 0xF4, 0xF4, AFTER_F4),
    (ONE_MORE, 0x80, 0xBF, READY),
    (TWO_MORE, 0x80, 0xBF, ONE_MORE),
    (THREE_MORE, 0x80, 0xBF, TWO_MORE),
    (AFTER_E0, 0xA0, 0xBF, ONE_MORE),
    (AFTER_ED, 0x80, 0x9F, ONE_MORE),
    (AFTER_F0, 0x90, 0xBF, TWO_MORE),
    (AFTER_F4, 0x80, 0x8F, TWO_MORE),
)
_TRANSITIONS = {
    (state, byte): next_state
    for state, low, high, next_state in _VALID_BYTE_RANGES
    for byte in range(low, high + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Emits each character as soon as it is complete, replacing invalid sequences with U+FFFD.

    The concatenated output equals decoding all bytes at once, regardless of chunk boundaries.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode a chunk of bytes, buffering any incomplete trailing sequence."""
        data = self._unfinished + data
        # UTF-8 is self-synchronizing, so the final state depends only on the last few bytes.
        state, sequence_start = READY, len(data)
        for i in range(max(len(data) - _MAX_PENDING_BYTES, 0), len(data)):
            if state == READY or (state, data[i]) not in _TRANSITIONS:
                state, sequence_start = READY, i
            state = _TRANSITIONS.get((state, data[i]), READY)
        decode_end = len(data) if state == READY else sequence_start
        self._unfinished = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def close(self) -> str:
        """Flush any incomplete sequence as U+FFFD and reset the decoder for the next text."""
        pending, self._unfinished = self._unfinished, b""
        return "�" if pending else ""

"""Streaming Viterbi segmentation of text into vocabulary pieces.

Characters are read one at a time. The search keeps one survivor path for each recent boundary from which a piece
could still be completed, so its window never exceeds the longest piece. Whenever the backpointers of all survivors
converge on one boundary, the pieces before it are final: they are committed and dropped from the search state.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

REMEMBERED_STEPS = 400_000
MAX_CACHED_CHUNKS = 60_000
MAX_CACHED_DEPTH = 16
MAX_CACHED_LENGTH = 32


@dataclass(slots=True, eq=False)
class _Path:
    """The uncommitted pieces up to a boundary, as a linked list of backpointers."""

    piece: str
    previous: "_Path | None"
    first: str
    depth: int
    score: float


# Pairs of (suffix read since a boundary, best path to that boundary), longest suffix first.
_Survivors = tuple[tuple[str, _Path | None], ...]
_SURVIVORS_KEY = ""

# A state transition: the next state and the token ids it commits.
_Step = tuple[dict, tuple[int, ...]]


class StreamingViterbi:
    """Finds the segmentation that maximises the sum of ``scores``, with adjacent pieces constrained by ``may_follow``.

    An out-of-vocabulary character becomes its own piece with ``unknown_score``. ``emit`` maps a piece to token ids.

    A transition depends only on the uncommitted text and the next input, which repeat frequently in natural text.
    Transitions are therefore kept in a bounded cache, which reduces most words to one dictionary lookup.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        unknown_score: float,
        may_follow: Callable[[str, str], bool],
        emit: Callable[[str], tuple[int, ...]],
    ) -> None:
        self._scores = scores
        self._unknown_score = unknown_score
        self._may_follow = may_follow
        self._emit = emit
        self._unfinished = {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self._spellings = {text: text for text in (*self._unfinished, *scores)}
        self._windows: dict[str, dict] = {}
        self._steps = self._chunks = 0

    def encode(self, chunks: Iterable[str]) -> list[int]:
        """Encode a stream of non-empty text ``chunks`` as token ids. Chunk boundaries do not affect the result."""
        ids: list[int] = []
        state = self._window((("", None),))
        for chunk in chunks:
            state, committed = state.get(chunk) or self._read(state, chunk)
            ids += committed
        _, path = state[_SURVIVORS_KEY][-1]
        ids += self._ids(_backtrack_pieces(path))
        return ids

    def _read(self, start: dict, chunk: str) -> _Step:
        state, ids = start, []
        for character in chunk:
            state, committed = state.get(character) or self._step(state, character)
            ids += committed
        transition = state, tuple(ids)
        if (
            self._chunks < MAX_CACHED_CHUNKS
            and len(ids) <= MAX_CACHED_DEPTH
            and len(chunk) <= MAX_CACHED_LENGTH
        ):
            start[chunk] = transition
            self._chunks += 1
        return transition

    def _step(self, state: dict, character: str) -> _Step:
        committed, survivors = self._commit(
            self._advance(state[_SURVIVORS_KEY], character)
        )
        self._steps += 1
        if self._steps > REMEMBERED_STEPS:
            self._steps = self._chunks = 0
            while self._windows:
                self._windows.popitem()[1].clear()
        state[character] = transition = self._window(survivors), self._ids(committed)
        return transition

    def _advance(self, survivors: _Survivors, character: str) -> _Survivors:
        """Find the best path to the boundary after ``character``, breaking ties by the longest final piece."""
        next_survivors, best_path = [], None
        for previous_suffix, path in survivors:
            suffix = self._spellings.get(
                previous_suffix + character, None if previous_suffix else character
            )
            if suffix in self._scores or not previous_suffix:
                candidate = self._extended(path, suffix)
                if (
                    best_path is None or candidate.score > best_path.score
                ) and self._may_follow(path.piece if path else "", suffix):
                    best_path = candidate
            if suffix in self._unfinished:
                next_survivors.append((suffix, path))
        return *next_survivors, ("", best_path)

    def _commit(self, survivors: _Survivors) -> tuple[list[str], _Survivors]:
        """Return the common prefix of all survivor paths, and the survivors with that prefix removed."""
        first_piece = survivors[-1][1].first
        if not all(path and path.first == first_piece for _, path in survivors):
            return [], survivors
        paths = [_backtrack_pieces(path) for _, path in survivors]
        prefix_length = 1
        while all(
            len(pieces) > prefix_length
            and pieces[prefix_length] == paths[0][prefix_length]
            for pieces in paths
        ):
            prefix_length += 1
        remaining = tuple(
            (suffix, self._path(pieces[prefix_length:]))
            for (suffix, _), pieces in zip(survivors, paths)
        )
        return paths[0][:prefix_length], remaining

    def _window(self, survivors: _Survivors) -> dict:
        """Get or create the state for this uncommitted text, which holds its survivors and cached transitions."""
        _, path = survivors[-1]
        state = {_SURVIVORS_KEY: survivors}
        if path and path.depth > MAX_CACHED_DEPTH:
            return state
        return self._windows.setdefault("".join(_backtrack_pieces(path)), state)

    def _extended(self, path: _Path | None, piece: str) -> _Path:
        score = self._scores.get(piece, self._unknown_score)
        if path is None:
            return _Path(piece, None, piece, 1, score)
        return _Path(piece, path, path.first, path.depth + 1, path.score + score)

    def _path(self, pieces: list[str]) -> _Path | None:
        path = None
        for piece in pieces:
            path = self._extended(path, piece)
        return path

    def _ids(self, pieces: list[str]) -> tuple[int, ...]:
        return tuple(token_id for piece in pieces for token_id in self._emit(piece))


def _backtrack_pieces(path: _Path | None) -> list[str]:
    pieces = []
    while path:
        pieces.append(path.piece)
        path = path.previous
    return pieces[::-1]

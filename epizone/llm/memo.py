"""A size-bounded cache for memoising per-word computations."""

from collections.abc import Callable, Sequence
from itertools import islice

MAX_ENTRIES = 600_000
MAX_KEY_BYTES = 96


class BoundedCache:
    """Cache keyed by byte string. When full, it evicts the newer half, since frequent words tend to appear early."""

    def __init__(self) -> None:
        self.known: dict = {}

    def get_all(
        self, keys: Sequence[bytes], compute: Callable[[list[bytes]], Sequence]
    ) -> list:
        """Return the result for each of the distinct ``keys``, passing all cache misses to ``compute`` in one call."""
        results = list(map(self.known.get, keys))
        missing_indices = [
            index for index, result in enumerate(results) if result is None
        ]
        missing_keys = [keys[index] for index in missing_indices]
        for index, key, result in zip(
            missing_indices, missing_keys, compute(missing_keys)
        ):
            results[index] = result
            if len(key) <= MAX_KEY_BYTES:
                self.known[key] = result
        if len(self.known) > MAX_ENTRIES:
            self.known = dict(islice(self.known.items(), MAX_ENTRIES // 2))
        return results

"""Train Zstandard dictionaries from any number of samples."""

import zstandard


def train_dictionary(samples: list[bytes], max_bytes: int, segment_size: int) -> bytes:
    """Train a dictionary of at most `max_bytes` from the most useful segments of the samples.

    Falls back to the concatenated raw samples if they are too few or too short to train on.
    """
    try:
        return zstandard.train_dictionary(
            max_bytes, samples, k=segment_size, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Leading zeros prevent the content from being parsed as a trained dictionary's header.
        return b"".join([bytes(8), *samples])[:max_bytes]

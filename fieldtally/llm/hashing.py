"""Hash functions over arrays of unsigned 64-bit integers."""

import numpy as np

# The five XXH64 primes and the initial seed used by Spark's ``xxhash64``.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
SPARK_SEED = 42


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    combined = left * _PRIMES[0]
    combined ^= combined >> 29
    combined += right
    return combined


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes starting at each offset of ``data`` as a uint64, zero-padding past the end."""
    return np.ndarray(
        len(data),
        f"{byte_order}u8",
        np.append(data, np.zeros(8, np.uint8)),
        strides=(1,),
    )


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes, doubling the hashed width on each pass over the data."""
    hashed_width = min(width, 8)
    hashes = splitmix64(
        ~sliding_uint64(data)[: max(len(data) - hashed_width + 1, 0)]
        << 8 * (8 - hashed_width)
    )
    while step := min(hashed_width, width - hashed_width):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        hashed_width += step
    return hashes


def spark_xxhash64(values: np.ndarray, seed: int = SPARK_SEED) -> np.ndarray:
    """Compute Spark's ``xxhash64`` for signed longs. Spark seeds each column with the hash of the preceding columns."""
    state = _rotate_left(values.view(np.uint64) * _PRIMES[1], 31) * _PRIMES[0]
    state ^= np.uint64((seed + int(_PRIMES[4]) + 8) % 2**64)
    state = _rotate_left(state, 27) * _PRIMES[0] + _PRIMES[3]
    state = (state ^ (state >> 33)) * _PRIMES[1]
    state = (state ^ (state >> 29)) * _PRIMES[2]
    return (state ^ (state >> 32)).view(np.int64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)

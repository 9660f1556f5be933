"""Seeds: places in a text that every long enough passage is sure to contain.

Of the codes at consecutive places, the smallest in each window is a seed
(winnowing).  Which places are seeds depends on the passage alone, so equal
passages have the same seeds wherever they stand.
"""

from __future__ import annotations

import numpy as np


def _over_window(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def winnow(codes: np.ndarray, begin: np.ndarray, length: int, size: int) -> np.ndarray:
    """Places of the seeds of several texts.

    ``codes[i]`` codes ``length`` elements from place i on; text t has the
    places ``begin[t]:begin[t+1]``.  Every run of ``size`` elements of one
    text contains a seed with all its elements.
    """
    if begin[-1] < size:
        return np.zeros(0, np.int64)
    codes = _order_of(codes)
    width = size - length + 1
    wanted = np.zeros(len(codes) + width - 1, codes.dtype)
    smallest = wanted[width - 1 : len(codes)]
    smallest[:] = _over_window(codes, width, np.minimum)
    for end in begin[1:-1].tolist():  # passages do not run on into the next text
        smallest[max(end - size + 1, 0) : end] = 0
    return np.flatnonzero(_over_window(wanted, width, np.maximum) == codes)


def _order_of(codes: np.ndarray) -> np.ndarray:
    """What seeds are compared by: the upper half of their codes, never 0."""
    return (codes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def seeds_of(codes: np.ndarray, seeds: np.ndarray, begin: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a run of ``size`` elements begins, and the number of its seed.

    That is the first of the seeds in the run with the smallest code there.
    """
    if begin[-1] < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = _order_of(codes)
    smallest = _over_window(codes, size - length + 1, np.minimum)
    fits = np.ones(len(smallest), bool)
    for end in begin[1:-1].tolist():
        fits[max(end - size + 1, 0) : end] = False
    marks = np.zeros(len(codes), np.int32)
    marks[seeds] = 1
    starts = np.flatnonzero(fits)
    number = (np.cumsum(marks) - marks)[starts].astype(np.int64)  # the next seed from here on
    own = codes[seeds]
    open_ = np.flatnonzero(own[number] != smallest[starts])
    while len(open_):
        number[open_] += 1
        open_ = open_[own[number[open_]] != smallest[starts[open_]]]
    return starts, number

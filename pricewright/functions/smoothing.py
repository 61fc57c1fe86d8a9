"""Vectorized trend indicator calculations over a batch of consecutive values.

Wilder's relative strength index (RSI) compares an average gain G with an average loss L. With
period n, G starts as the mean of the first n gains and then follows
``G = ((n - 1) * G + gain) / n``. L is computed the same way. The RSI is ``100 * G / (G + L)``.
"""

from dataclasses import dataclass, field

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# If average gain plus average loss is below this threshold, treat the series as flat (RSI of 0).
RSI_EPSILON = 1e-8


@dataclass(frozen=True)
class IndicatorPeriods:
    """Indicator window lengths, in rows. Time gaps are not filled.

    Attributes:
        sma: Simple moving average periods. Each produces an ``sma_<period>`` column.
        rsi: The RSI period.
        short_histories: Lookback lengths. Each produces an ``rsi_<rows>`` column, the RSI computed
            from only that many trailing rows.
    """

    sma: tuple[int, ...] = (10, 30)
    rsi: int = 14
    short_histories: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if min((self.rsi, *self.sma)) < 1:
            raise ValueError("A period must be at least 1.")
        if any(window <= self.rsi for window in self.short_histories):
            raise ValueError("A history must be longer than the period of the RSI.")

    @property
    def columns(self) -> list[str]:
        sma_columns = [f"sma_{period}" for period in self.sma]
        return [
            *sma_columns,
            "rsi",
            *(f"rsi_{window}" for window in self.short_histories),
        ]

    @property
    def warm_up(self) -> int:
        """The number of leading rows in a series before all indicators are available."""
        return max((self.rsi + 1, *self.sma, *self.short_histories)) - 1

    @property
    def decay(self) -> float:
        return (self.rsi - 1) / self.rsi


DEFAULT_PERIODS = IndicatorPeriods()


@dataclass(frozen=True)
class IndicatorState:
    """State carried between batches to compute a series' indicators incrementally."""

    count: int = 0
    recent: np.ndarray = field(default_factory=lambda: np.empty(0))
    averages: np.ndarray = field(default_factory=lambda: np.zeros(2))


def compute_indicators(
    state: IndicatorState,
    values: np.ndarray,
    is_start: np.ndarray,
    initial_states: np.ndarray,
    periods: IndicatorPeriods,
) -> tuple[dict[str, np.ndarray], IndicatorState]:
    """Compute indicators for the next batch of values, which may span multiple series.

    Args:
        state: State from the previous batch, used if the first value continues its last series.
        values: A non-empty array of finite values.
        is_start: Boolean mask marking the first row of each new series.
        initial_states: The position, average gain and average loss at each series start. All are
            0 unless the series is being resumed.
        periods: The indicators to compute.

    Returns:
        The indicator columns (NaN during warm-up) plus ``position``, ``avg_gain`` and ``avg_loss``,
        and the updated state of the last series.
    """
    count, warm_up = len(values), periods.warm_up
    offsets = np.append(
        state.count, initial_states[:, 0].astype(np.int64) - np.flatnonzero(is_start)
    )
    position = np.arange(count) + offsets[np.cumsum(is_start)]
    padded = np.concatenate(
        [np.zeros(warm_up - len(state.recent)), state.recent, values]
    )
    gains_losses = _gains_and_losses(padded) / periods.rsi

    decay = np.where(position > periods.rsi, periods.decay, 1.0)
    increments = gains_losses[:, -count:].copy()
    increments[:, 0] += decay[0] * state.averages
    decay[is_start], increments[:, is_start] = 0.0, initial_states[:, 1:].T
    gain, loss = averages = _solve_recurrence(decay, increments)

    def mask_warm_up(indicator: np.ndarray, min_periods: int) -> np.ndarray:
        return np.where(position >= min_periods - 1, indicator[-count:], np.nan)

    columns = {"position": position, "avg_gain": gain, "avg_loss": loss}
    columns["rsi"] = mask_warm_up(_compute_rsi(gain, loss), periods.rsi + 1)
    for window in periods.sma:
        columns[f"sma_{window}"] = mask_warm_up(
            sliding_window_view(padded, window).mean(axis=1), window
        )
    for window in periods.short_histories:
        weights = periods.decay ** np.minimum(
            np.arange(window - 1), window - 1 - periods.rsi
        )
        window_averages = (
            np.convolve(changes, weights, "valid") for changes in gains_losses
        )
        columns[f"rsi_{window}"] = mask_warm_up(_compute_rsi(*window_averages), window)

    rows_seen = int(position[-1]) + 1
    return columns, IndicatorState(
        rows_seen, padded[-min(rows_seen, warm_up) :], averages[:, -1]
    )


def _gains_and_losses(values: np.ndarray) -> np.ndarray:
    change = np.nan_to_num(np.diff(values))
    return np.maximum(np.stack([change, -change]), 0.0)


def _compute_rsi(gain: np.ndarray, loss: np.ndarray) -> np.ndarray:
    total = gain + loss
    return 100 * np.divide(
        gain, total, out=np.zeros_like(total), where=total >= RSI_EPSILON
    )


def _solve_recurrence(decay: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Solve ``y[i] = decay[i] * y[i - 1] + increments[i]`` in place with a doubling prefix scan."""
    stride = 1
    while decay[stride:].any():
        increments[:, stride:] += decay[stride:] * increments[:, :-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return increments

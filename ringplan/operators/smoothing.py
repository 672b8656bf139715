"""Iterative smoothers for outlier cleaning that can't be expressed as window functions.

All functions take a matrix with one series per row, right-padded with NaN, and process the rows independently.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Number of cycles over which the seasonal component is averaged.
_SEASON_CYCLES = 11
# Reweighting converges once the fit changes by less than this fraction of the zero-weight residual cutoff.
_SETTLED, _MAX_REWEIGHTINGS = 0.02, 15
# Minimum running median window, wide enough to tolerate five outliers.
_MEDIAN_WINDOW_SIZE = 11
# Spans of the super smoother's three local linear fits, as fractions of the series length.
_NARROW, _MIDDLE, _WIDE = 0.05, 0.2, 0.5


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: float
) -> np.ndarray:
    return np.where(
        denominator > 0, numerator / np.where(denominator > 0, denominator, 1), default
    )


def _take_clipped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    width = values.shape[1]
    return values.take(
        indices.clip(0, width - 1) + width * np.arange(len(values))[:, None]
    )


def count(values: np.ndarray) -> np.ndarray:
    """Count the non-NaN values in each row."""
    return np.sum(~np.isnan(values), axis=1, keepdims=True)


def quantile(values: np.ndarray, q: float) -> np.ndarray:
    """Compute each row's interpolated quantile, ignoring NaNs. Avoids np.nanquantile's Python loop over rows."""
    sorted_values = np.sort(values, axis=1)
    position = q * (count(values) - 1)
    lower = _take_clipped(sorted_values, np.floor(position).astype(int))
    upper = _take_clipped(sorted_values, np.ceil(position).astype(int))
    return lower + (upper - lower) * (position % 1)


def interpolate(values: np.ndarray) -> np.ndarray:
    """Fill NaNs by linear interpolation. Leading and trailing NaNs take the nearest valid value."""
    width = values.shape[1]
    is_valid = ~np.isnan(values)
    if is_valid.all():
        return values
    position = np.arange(width)
    prev_idx = np.maximum.accumulate(np.where(is_valid, position, -1), axis=1)
    next_idx = np.minimum.accumulate(
        np.where(is_valid, position, width)[:, ::-1], axis=1
    )[:, ::-1]
    prev_idx, next_idx = np.where(prev_idx < 0, next_idx, prev_idx), np.where(
        next_idx == width, prev_idx, next_idx
    )
    start = _take_clipped(values, prev_idx)
    end = _take_clipped(values, next_idx)
    return start + (end - start) * _safe_divide(
        position - prev_idx, next_idx - prev_idx, 0
    )


def _window_sum(values: np.ndarray, kernel: np.ndarray, step: int = 1) -> np.ndarray:
    radius = len(kernel) // 2 * step
    width = values.shape[1]
    # Transpose so that each kernel tap reads contiguous memory and needs no separate allocation.
    padded, (total, term) = np.zeros((width + 2 * radius, len(values))), np.zeros(
        (2, width, len(values))
    )
    padded[radius : radius + width] = values.T
    for tap, weight in enumerate(kernel):
        total += np.multiply(weight, padded[tap * step : tap * step + width], out=term)
    return total.T.copy()


def centred_mean(values: np.ndarray) -> np.ndarray:
    """Compute a centred three-point moving average, ignoring NaNs."""
    kernel = np.ones(3)
    return _safe_divide(
        _window_sum(np.nan_to_num(values), kernel),
        _window_sum(~np.isnan(values), kernel),
        np.nan,
    )


def _tricube_kernel(radius: int) -> np.ndarray:
    return (1 - np.abs(np.arange(-radius, radius + 1) / (radius + 1)) ** 3) ** 3


def _fit_local_linear(
    values: np.ndarray, weights: np.ndarray, radius: int
) -> np.ndarray:
    kernel = _tricube_kernel(radius)
    offset = np.arange(-radius, radius + 1)
    weight_sum = _window_sum(weights, kernel)
    x, xx = (
        _safe_divide(_window_sum(weights, kernel * offset**power), weight_sum, np.nan)
        for power in (1, 2)
    )
    y, xy = (
        _safe_divide(
            _window_sum(weights * values, kernel * offset**power), weight_sum, np.nan
        )
        for power in (0, 1)
    )
    # The variance floor shrinks the slope towards zero when a single point has nearly all the weight.
    return interpolate(y - x * (xy - x * y) / np.maximum(xx - x * x, 0.001))


def running_median(
    values: np.ndarray, window_size: int = _MEDIAN_WINDOW_SIZE
) -> np.ndarray:
    """Compute the median of the `window_size` nearest points. Unlike a linear fit, it tracks level shifts at once."""
    length = count(values)
    padded = np.pad(values, ((0, 0), (0, window_size)), constant_values=np.nan)
    sorted_windows = np.sort(sliding_window_view(padded, window_size, axis=1), axis=2)
    raw_medians = (
        sorted_windows[..., (window_size - 1) // 2]
        + sorted_windows[..., window_size // 2]
    ) / 2
    medians = np.where(np.isnan(sorted_windows[..., -1]), np.nan, raw_medians)
    centred = _take_clipped(
        medians,
        np.minimum(np.arange(values.shape[1]) - window_size // 2, length - window_size),
    )
    return np.where(length < window_size, quantile(values, 0.5), centred)


def _fit_initial_components(
    values: np.ndarray, period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Initialize trend and seasonality from running and phase medians, robust to spikes and outages even at the end."""
    width, length = values.shape[1], count(values)
    trend = running_median(values, period * math.ceil(_MEDIAN_WINDOW_SIZE / period))
    seasonal = np.zeros(values.shape)
    for phase in range(min(period, width)):
        seasonal[:, phase::period] = quantile((values - trend)[:, phase::period], 0.5)
    return np.nan_to_num(trend), np.where(length >= 3 * period, seasonal, 0)


def estimate_noise_floor(values: np.ndarray) -> np.ndarray:
    """Return the minimum noise level to assume for each series, slightly above floating-point rounding error."""
    return 1e-9 * quantile(np.abs(values), 1)


def decompose(
    values: np.ndarray, noise_mask: np.ndarray, period: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trend, seasonal component and final robustness weights, based on STL (Cleveland et al. 1990).

    `values` must have no gaps. Only entries selected by `noise_mask` are used to estimate the residual scale. Series
    of two periods or fewer have a zero seasonal component.
    """
    (trend, seasonal), weights = _fit_initial_components(values, period), np.zeros_like(
        values
    )
    active_idx = np.arange(len(values))
    for _ in range(_MAX_REWEIGHTINGS):
        rows = values[active_idx]
        fitted = trend[active_idx] + seasonal[active_idx]
        residual_scale = quantile(
            np.where(noise_mask[active_idx], np.abs(rows - fitted), np.nan), 0.5
        )
        cutoff = 6 * np.maximum(residual_scale, estimate_noise_floor(rows))
        weights[active_idx] = (
            1 - np.fmin(_safe_divide(np.abs(rows - fitted), cutoff, 0), 1) ** 2
        ) ** 2 * ~np.isnan(rows)
        trend[active_idx], seasonal[active_idx] = _refit_components(
            np.nan_to_num(rows),
            weights[active_idx],
            trend[active_idx],
            count(rows),
            period,
        )
        has_changed = (
            np.abs(trend[active_idx] + seasonal[active_idx] - fitted)
            > _SETTLED * cutoff
        )
        active_idx = active_idx[(has_changed & ~np.isnan(rows)).any(axis=1)]
        if not len(active_idx):
            break
    return trend, seasonal, weights


def _refit_components(
    values: np.ndarray,
    weights: np.ndarray,
    trend: np.ndarray,
    length: np.ndarray,
    period: int,
) -> tuple[np.ndarray, np.ndarray]:
    pad_width = ((0, 0), (period, period))
    kernel = _tricube_kernel(_SEASON_CYCLES // 2)
    sums = (
        _window_sum(np.pad(terms, pad_width), kernel, period)
        for terms in (weights * (values - trend), weights)
    )
    cycle = _safe_divide(*sums, 0)
    low_pass = np.convolve(np.ones(period), np.ones(period)) / period**2
    seasonal = (cycle - _window_sum(cycle, low_pass))[:, period:-period] * (
        length > 2 * period
    )
    return _fit_local_linear(values - seasonal, weights, period - 1), seasonal


def seasonal_strength(detrended: np.ndarray, seasonal: np.ndarray) -> np.ndarray:
    """Return the fraction of detrended variance explained by the seasonal component, from 0 to 1."""

    def sum_squared_deviations(values: np.ndarray) -> np.ndarray:
        mean = _safe_divide(np.nansum(values, axis=1, keepdims=True), count(values), 0)
        return np.nansum((values - mean) ** 2, axis=1, keepdims=True)

    return np.maximum(
        1
        - _safe_divide(
            sum_squared_deviations(detrended - seasonal),
            sum_squared_deviations(detrended),
            1,
        ),
        0,
    )


def super_smooth(values: np.ndarray) -> np.ndarray:
    """Fit running lines with spans chosen locally by leave-one-out error (Friedman 1984). Requires gap-free input."""
    length = count(values)
    position = np.arange(values.shape[1])

    def fit_running_line(
        targets: np.ndarray, span: float
    ) -> tuple[np.ndarray, np.ndarray]:
        size = np.minimum(
            2 * np.maximum(np.rint(span * length / 2).astype(int), 2) + 1, length
        ).clip(1)
        start = np.minimum(position - size // 2, length - size).clip(0)
        cumsums = (
            np.pad(np.cumsum(terms, axis=1), ((0, 0), (1, 0)))
            for terms in (targets, targets * position)
        )
        y, xy = (
            _take_clipped(cumsum, start + size) - _take_clipped(cumsum, start)
            for cumsum in cumsums
        )
        centre = start + (size - 1) / 2
        scaled_offset = _safe_divide(position - centre, size * (size**2 - 1.0) / 12, 0)
        return (
            y / size + (xy - centre * y) * scaled_offset,
            1 / size + (position - centre) * scaled_offset,
        )

    spans = np.array([_NARROW, _MIDDLE, _WIDE])
    fits = [fit_running_line(values, span) for span in spans]
    errors = [
        fit_running_line(
            _safe_divide(np.abs(values - fitted), 1 - leverage, 0), _MIDDLE
        )[0]
        for fitted, leverage in fits
    ]
    span = fit_running_line(spans[np.argmin(errors, axis=0)], _MIDDLE)[0]
    blended = sum(
        fitted * np.interp(span, spans, basis)
        for (fitted, _), basis in zip(fits, np.eye(3))
    )
    return fit_running_line(blended, _NARROW)[0]

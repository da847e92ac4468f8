"""Fit a single link's forecast model with NumPy. Runs inside Spark tasks.

The model is additive, following Taylor and Letham, "Forecasting at scale" (2018): a piecewise linear trend
with changepoints, daily and weekly Fourier seasonality, and regressors for weekends and event hours.
"""

import numpy as np

# Shorter series fall back to their mean, since the full model would overfit.
MIN_HOURS = 200

_WEEK = 168

# Ridge penalty per Fourier term, keyed by cycles per week. Multiples of seven model daily seasonality. Adjacent
# frequencies let the daily profile vary over the week, for example with weaker rush hours at the weekend.
_DAILY_WAVES = {7 * harmonic: 3.0 for harmonic in range(1, 7)}
_WEEKLY_WAVES = {
    cycles: 30.0 for cycles in (1, 2, 3, 5, 6, 8, 9, 12, 13, 15, 16, 19, 20, 22, 23)
}
_CYCLES, _WAVE_PENALTIES = np.array(list((_DAILY_WAVES | _WEEKLY_WAVES).items())).T

# Number of evenly spaced candidate changepoints and the fraction of the time span they cover. The remainder is
# reserved for the final slope, which needs enough data to be extrapolated.
BEND_CANDIDATES = 40
BEND_RANGE = 0.95
# Lasso penalty on changepoints, in units of noise scale times the square root of the series length. At this
# strength, about 5% of series with a linear trend get a spurious changepoint.
_BEND_LASSO = 0.12
_SLOPE_RIDGE = 0.1
# Drop changepoints whose slope change amounts to less than this many mph over the whole series.
_NEGLIGIBLE_BEND = 0.1

# Clip residuals at this many robust standard deviations to limit the influence of spikes and incidents.
_ERROR_LIMIT = 2.0
_MAD_TO_SIGMA = 1.4826
_PASSES = 12

_BAND_SHARE = 0.8


def fit(
    hours: np.ndarray,
    speeds: np.ndarray,
    weekend: np.ndarray,
    event: np.ndarray,
    n_changepoints: int = BEND_CANDIDATES,
    changepoint_range: float = BEND_RANGE,
) -> dict:
    """Fit one series and return the model fields. `hours` must be ascending and start at 0."""
    params = {
        "intercept": speeds.mean(),
        "slope": 0.0,
        "changepoints": [],
        "waves": [],
        "weekend_effect": 0.0,
        "event_effect": 0.0,
    }
    residuals = speeds - speeds.mean()
    if len(speeds) >= MIN_HOURS and np.ptp(speeds) > 0:
        changepoint_hours = np.unique(
            np.linspace(0, changepoint_range * hours[-1], n_changepoints + 1)[
                1:
            ].round()
        )
        seasonal_params, seasonal_residuals = _fit_seasonal(
            hours, speeds, weekend, event, changepoint_hours
        )
        if seasonal_residuals @ seasonal_residuals < residuals @ residuals:
            params = seasonal_params
            residuals = seasonal_residuals
    # In-sample residuals understate forecast error, so correct with Akaike's final prediction error (FPE) factor.
    n_params = len(params["changepoints"]) + 2 * len(params["waves"])
    fpe_factor = np.sqrt((len(speeds) + n_params) / (len(speeds) - n_params))
    return params | {
        "sigma": np.sqrt(np.mean(residuals**2)),
        "half_band": np.quantile(np.abs(residuals), _BAND_SHARE) * fpe_factor,
        "n_hours": len(speeds),
        "y_std": speeds.std(),
    }


def _fit_seasonal(
    hours: np.ndarray,
    speeds: np.ndarray,
    weekend: np.ndarray,
    event: np.ndarray,
    changepoint_hours: np.ndarray,
) -> tuple[dict, np.ndarray]:
    span = hours[-1]
    week_angles = 2 * np.pi / _WEEK * np.outer(np.arange(_WEEK), _CYCLES)
    terms = [
        (np.maximum(0, hours[:, None] - changepoint_hours) / span, 1.0),
        (
            np.column_stack([np.ones(len(hours)), hours / span, weekend, event]),
            [0.0, _SLOPE_RIDGE, 1.0, 1.0],
        ),
        (np.cos(week_angles)[hours % _WEEK], _WAVE_PENALTIES),
        (np.sin(week_angles)[hours % _WEEK], _WAVE_PENALTIES),
    ]
    design = np.hstack([columns for columns, _ in terms])
    penalties = np.concatenate(
        [np.broadcast_to(penalty, columns.shape[1]) for columns, penalty in terms]
    )

    coefs = _solve_robust_regression(design, speeds, penalties, len(changepoint_hours))
    term_ends = np.cumsum([columns.shape[1] for columns, _ in terms])
    (
        deltas,
        (intercept, scaled_slope, weekend_effect, event_effect),
        cos_coefs,
        sin_coefs,
    ) = np.split(coefs, term_ends[:-1])

    periods = _WEEK / _CYCLES
    peaks = np.arctan2(sin_coefs, cos_coefs) / (2 * np.pi) % 1 * periods
    params = {
        "intercept": intercept,
        "slope": scaled_slope / span,
        "changepoints": [
            {"start_hour": float(hour), "slope_change": delta / span}
            for hour, delta in zip(changepoint_hours, deltas, strict=True)
            if delta
        ],
        "waves": [
            {"period_hours": period, "amplitude": amplitude, "peak_hour": peak}
            for period, amplitude, peak in zip(
                periods, np.hypot(cos_coefs, sin_coefs), peaks, strict=True
            )
        ],
        "weekend_effect": weekend_effect,
        "event_effect": event_effect,
    }
    return params, speeds - design @ coefs


def _solve_robust_regression(
    design: np.ndarray, speeds: np.ndarray, penalties: np.ndarray, n_changepoints: int
) -> np.ndarray:
    """Approximate a Huber loss and a lasso penalty on changepoints with iteratively reweighted ridge regression.

    The changepoint columns must come first in `design`. Only the targets and penalties change between
    iterations, so the expensive Gram matrix is computed once.
    """
    changepoint_idx = slice(n_changepoints)
    gram = design.T @ design
    targets = speeds
    penalties = penalties.copy()
    for _ in range(_PASSES):
        coefs = np.linalg.solve(gram + np.diag(penalties), design.T @ targets)
        fitted = design @ coefs
        noise_scale = max(
            _MAD_TO_SIGMA * np.median(np.abs(speeds - fitted)), 1e-3 * speeds.std()
        )
        targets = fitted + np.clip(
            speeds - fitted, -_ERROR_LIMIT * noise_scale, _ERROR_LIMIT * noise_scale
        )
        penalties[changepoint_idx] = (
            _BEND_LASSO
            * np.sqrt(len(speeds))
            * noise_scale
            / (np.abs(coefs[changepoint_idx]) + 1e-6)
        )

    # Refit the selected changepoints without the lasso penalty to remove its shrinkage bias.
    penalties[changepoint_idx] = _SLOPE_RIDGE
    active = np.ones(len(coefs), dtype=bool)
    active[changepoint_idx] = np.abs(coefs[changepoint_idx]) >= _NEGLIGIBLE_BEND
    coefs[~active] = 0.0
    coefs[active] = np.linalg.solve(
        (gram + np.diag(penalties))[np.ix_(active, active)],
        (design.T @ targets)[active],
    )
    return coefs

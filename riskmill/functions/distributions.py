"""Spark SQL expressions for the normal and Student's t distributions."""

from collections.abc import Callable, Sequence

from riskmill.functions.scalar import number

MIN_PROBABILITY = 1e-300

# Numerator and denominator coefficients, lowest power first, of the three rational approximations
# in Wichura (1988), "Algorithm AS 241: the percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666,
        133.14166789178438,
        1971.5909503065514,
        13731.693765509461,
        45921.953931549871,
        67265.770927008701,
        33430.575583588128,
        2509.0809287301227,
    ),
    (
        1.0,
        42.313330701600911,
        687.18700749205791,
        5394.1960214247511,
        21213.794301586596,
        39307.895800092711,
        28729.085735721943,
        5226.4952788528546,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        1.4234371107496836,
        4.6303378461565453,
        5.7694972214606914,
        3.6478483247632046,
        1.2704582524523684,
        0.24178072517745061,
        0.022723844989269185,
        7.7454501427834141e-4,
    ),
    (
        1.0,
        2.0531916266377588,
        1.6763848301838038,
        0.68976733498510000,
        0.14810397642748007,
        0.015198666563616457,
        5.4759380849953449e-4,
        1.0507500716444168e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011038,
        5.4637849111641144,
        1.7848265399172913,
        0.29656057182850489,
        0.026532189526576123,
        1.2426609473880784e-3,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588794,
        0.13692988092273581,
        0.014875361290850615,
        7.8686913114561326e-4,
        1.8463183175100547e-5,
        1.4215117583164459e-7,
        2.0442631033899398e-15,
    ),
)


def normal_quantile(probability: str) -> str:
    """Compute the standard normal quantile for a probability in (0, 1), to about 16 digits."""
    q = f"({probability} - 0.5D)"
    r = f"sqrt(-ln(least({probability}, 1D - {probability})))"
    return f"""CASE
        WHEN abs({q}) <= 0.425D
            THEN {q} * {_rational(_CENTRAL_COEFFICIENTS, f"(0.180625D - {q} * {q})")}
        WHEN {r} <= 5D THEN signum({q}) * {_rational(_NEAR_TAIL_COEFFICIENTS, f"({r} - 1.6D)")}
        ELSE signum({q}) * {_rational(_FAR_TAIL_COEFFICIENTS, f"({r} - 5D)")} END"""


def plotting_position(rank: str, count: str) -> str:
    """Compute Filliben's (1975) estimate of the uniform order statistic median for a rank."""
    return f"""CASE
        WHEN {rank} = {count} THEN power(0.5D, 1D / {count})
        WHEN {rank} = 1 THEN -expm1(ln(0.5D) / {count})
        ELSE ({rank} - 0.3175D) / ({count} + 0.365D) END"""


def normal_upper_tail(z: str) -> str:
    """Compute the standard normal survival function, P(Z > z)."""
    two_sided_p = _two_sided_tail(z, lambda square: f"exp(-{square} / 2)")
    return _clamp_probability(f"abs(IF({z} < 0, 1D, 0D) - {two_sided_p} / 2)")


def student_two_sided_tail(t: str, dof: str) -> str:
    """Compute the two-sided p-value of a t statistic with ``dof`` degrees of freedom."""
    return _clamp_probability(
        _two_sided_tail(t, lambda square: f"exp(-{dof} / 2 * log1p({square} / {dof}))")
    )


def _two_sided_tail(statistic: str, kernel: Callable[[str], str]) -> str:
    """Compute a two-sided tail probability using Craig's (1991) formula.

    The probability is the mean of kernel(statistic^2 / sin(angle)^2) over angles in (0, pi/2).
    Substituting cot(angle) = exp(u) gives a smooth integral over the real line. The trapezoid rule
    with u = step / 8 is accurate to the last digits even for tiny probabilities, and needs neither
    the gamma nor the error function, which Spark SQL lacks.
    """
    integrand = (
        kernel(f"({statistic} * {statistic} * (1 + exp(step / 4)))")
        + " / cosh(step / 8)"
    )
    return f"(aggregate(sequence(-320, 320), 0D, (area, step) -> area + {integrand}) / (8 * pi()))"


def _clamp_probability(value: str) -> str:
    minimum = number(MIN_PROBABILITY)
    return f"CASE WHEN {value} < {minimum} THEN 0D WHEN {value} > 1 THEN 1D ELSE {value} END"


def _rational(coefficients: tuple[Sequence[float], Sequence[float]], value: str) -> str:
    numerator, denominator = (_polynomial(coeffs, value) for coeffs in coefficients)
    return f"{numerator} / {denominator}"


def _polynomial(coefficients: Sequence[float], value: str) -> str:
    constant, *rest = coefficients
    return (
        f"({number(constant)} + {value} * {_polynomial(rest, value)})"
        if rest
        else number(constant)
    )

"""Work around slow whole-stage code generation for very wide projections.

Whole-stage codegen fuses a projection and its adjacent operators into one method. The JVM does not JIT-compile
methods larger than 8,000 bytes, which makes the whole stage several times slower. Spark excludes a projection
containing a higher-order function from whole-stage codegen and splits it into small methods instead.
"""


def isolate_codegen_stage(numeric_expr: str) -> str:
    """Wrap a numeric SQL expression in a no-op that excludes its projection from whole-stage codegen."""
    return f"({numeric_expr} + aggregate(array(0), 0, (total, zero) -> total + zero))"

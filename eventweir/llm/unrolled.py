"""Loop unrolling for short arrays, so that Spark can use code generation.

Spark interprets lambdas in higher-order functions, which is several times slower than generated
code. The leading array elements, enough to cover most lines of text, are unrolled into plain
expressions, and only the remainder goes through a lambda.
"""

from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNROLL_LENGTH = 128
_TERMS_PER_BLOCK = 16


def array_xor(array_col: str, template: str) -> Column:
    """XOR a long-valued expression over the elements of `array_col`, returning 0 if it is empty.

    `template` is SQL with ``{0}`` as the element placeholder. It must return null for null input.
    """

    def unroll_block(indices: tuple[int, ...]) -> str:
        terms = [
            f"nvl({template.format(f'get({array_col}, {i})')}, 0L)" for i in indices
        ]
        return f"if(size({array_col}) > {indices[0]}, {' ^ '.join(terms)}, 0L)"

    tail = f"slice({array_col}, {_UNROLL_LENGTH + 1}, size({array_col}))"
    tail_xor = (
        f"aggregate({tail}, 0L, (bits, element) -> bits ^ {template.format('element')})"
    )
    return F.expr(
        " ^ ".join(
            [
                *map(unroll_block, batched(range(_UNROLL_LENGTH), _TERMS_PER_BLOCK)),
                tail_xor,
            ]
        )
    )

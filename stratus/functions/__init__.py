"""Column expressions: time conversion, JSON inspection and text helpers.

Every function returns a native ``Column`` expression, so it runs inside
whole-stage code generation on the executors; none calls Python per row.
"""

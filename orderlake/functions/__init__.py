"""Column expressions. All use built-in Spark functions, so rows never leave the JVM.

Building an expression takes many calls from Python to the JVM. Expressions needed in every streaming
micro-batch are cached, which is safe because a Column is immutable and not bound to a session.
"""

"""Column expressions built as Spark SQL strings.

The tables here have hundreds of columns. One string per column reaches the JVM in a single Py4J
call, whereas building the same expression from ``Column`` objects takes dozens.
"""

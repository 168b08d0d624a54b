"""DuckDB statements for the student queries."""

STUDENTS_BY_AGE = """
SELECT id, name, age, row_number() OVER (ORDER BY age DESC NULLS LAST, id)::BIGINT AS position FROM students"""

TYPED_RECORD_ROUND_TRIP = "SELECT id, name FROM students"

KV_SEQUENCE_ROUND_TRIP = "SELECT name AS key, age AS value FROM students WHERE name IS NOT NULL AND age IS NOT NULL"

JDBC_STUDENT_READ = "SELECT id, name, age FROM students"

JDBC_STUDENT_BATCH_INSERT = JDBC_STUDENT_READ

JDBC_STUDENT_APPEND = "SELECT id, name, age FROM students UNION ALL SELECT id, name, age FROM students"

JDBC_STUDENT_RANGE_READ = """
SELECT id::VARCHAR AS id, name, age::VARCHAR AS age FROM students WHERE id BETWEEN 1001 AND 1005"""

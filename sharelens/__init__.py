"""sharelens: Spark jobs that find shared and handed-off accounts.

The package reads sign-in, study-activity and exam logs, locates IP
addresses with a distributed longest-prefix join, profiles how users sign
in and study, and flags accounts for geographic spread, impossible travel,
overlapping exams, device churn, activity long after the exam date and
erratic scores.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"

"""The jobs. Each takes a session and the folder of the input tables, and returns a DataFrame.

Jobs that store tables also take an ``output`` folder; without one, their tables last only as long
as the application. Jobs that score take a ``model`` folder with an export to use instead of the
deployed model. What a job has to report goes to the ``duecast`` logger.
"""

"""DataFrame -> DataFrame transforms.

Every operator takes and returns a DataFrame and leaves reading and
writing to ``bookpulse.sources``, so they compose with ``df.transform``
and let Catalyst plan each job as a whole.
"""

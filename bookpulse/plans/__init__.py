"""End-to-end jobs over a deployment folder of input tables.

Each job takes a session and the folder holding the input tables
(``raw_reviews``, ``feed_lines``, ``marketplaces``) and returns a
DataFrame.  Jobs that write tables write under a fresh folder inside the
session's shared checkpoint folder (see ``bookpulse.session``) and return
what a read of the written table gives.
"""

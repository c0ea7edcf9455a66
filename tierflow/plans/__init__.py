"""Named jobs over a landing root.

Every public function here takes ``(spark, root)`` -- the session and the
folder holding the landed feed tables -- plus keyword parameters with
defaults, and returns a DataFrame.  Jobs that write tables put them under
the session's shared checkpoint folder unless given an explicit location.
"""

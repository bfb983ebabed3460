-- Every distinct raw job value of the roster; null is one group.
SELECT job FROM characters GROUP BY job

WITH {registry}
SELECT * FROM registered

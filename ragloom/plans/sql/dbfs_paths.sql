-- Listed paths of the dbfs: scheme, with the scheme removed.
SELECT substr(path, 6) AS path FROM pdf_files WHERE starts_with(path, 'dbfs:')

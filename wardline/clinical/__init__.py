"""Clinical and pharmacy DataFrame transformations. These modules do not read job inputs or write job outputs."""

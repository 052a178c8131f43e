SELECT * FROM eob_versions

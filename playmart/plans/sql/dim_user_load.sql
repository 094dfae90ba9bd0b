SELECT * FROM versions

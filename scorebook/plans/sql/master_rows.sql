-- The master table is the same whether or not it has been written.
-- uses: master_table
SELECT * FROM master_table

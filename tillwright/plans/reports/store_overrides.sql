-- uses: store_header
SELECT store, title, title1, title2 FROM store_header

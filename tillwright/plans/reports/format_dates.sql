-- uses: attach_print_info
SELECT store, dt, ws, date_text, print_text FROM attach_print_info

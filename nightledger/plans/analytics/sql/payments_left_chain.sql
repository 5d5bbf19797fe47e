SELECT client_id, account_num, stored_card, trans_id, trans_date, amt FROM ${client_paths}

SELECT auction_id, item_id, item_name, auction_link, winner, win_price, actual_price, voucher, bidomatic_on
FROM merged_auctions
